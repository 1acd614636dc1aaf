"""Arrival responses as a stream: each micro-batch lands new polls, appends new silver
observations and quarantine rows, carries the latest poll per stop forward and rewrites
the v1 board.

Every write is keyed (ingest id, row key, reject key, stop), so a replayed batch adds
nothing and a restart from the checkpoint resumes where the last committed batch ended.
Late rows are processed once, in the batch they arrive in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from omnibus.operators import board as brd
from omnibus.plans.arrivals import V1Store, process_bronze_batch
from omnibus.plans.catalogue import Catalogue, build_catalogue
from omnibus.schemas import GOLD_V1
from omnibus.session import Workspace, materialize, new_run_dir
from omnibus.sources import landing, sinks
from omnibus.sources.tables import Tables

TRIGGER_S = 60


def response_stream(spark: SparkSession, folder: str, source: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """The response log read as a file stream, in landing order, with each row's place in its file
    (``_metadata``), by which repeats are told apart without shuffling a body.

    By default the stream reads the folder's ``api_responses.parquet``; ``source`` names a
    landing folder instead, where each new Parquet file (at any depth) is new input.
    """
    schema = spark.read.parquet(f"{folder.rstrip('/')}/api_responses.parquet").schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if source:
        return reader.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").parquet(source).select("*", "_metadata")
    # A pattern, so that the table may be one file or a folder of part files.
    return reader.parquet(f"{folder.rstrip('/')}/api_responses.parque[t]").select("*", "_metadata")


def stored_catalogue(spark: SparkSession, t: Tables, root: str) -> Catalogue:
    """The catalogue written once for the stream's lifetime, so batches read small tables."""
    c = build_catalogue(t)
    return Catalogue(materialize(c.stops, f"{root}/stops"), materialize(c.headsigns, f"{root}/headsigns"),
                     materialize(c.stop_lines, f"{root}/stop_lines"), materialize(c.lines, f"{root}/lines"))


def catalogue_at(spark: SparkSession, t: Tables, path: str) -> Catalogue:
    if sinks.table_exists(spark, f"{path}/lines"):
        return Catalogue(*(spark.read.parquet(f"{path}/{n}") for n in ("stops", "headsigns", "stop_lines", "lines")))
    return stored_catalogue(spark, t, path)


def arrivals_batch(c: Catalogue, store: V1Store, as_of, stale_s: int):
    def run(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        with Workspace(spark, f"batch-{epoch_id}") as work:
            landed = work.stage(landing.land_arrivals(batch), "landed")
            store.land(landed, landed)
            # All that landed, not only what is new to bronze: a batch that failed after the line
            # above comes again, and every later table skips the keys that it holds.
            process_bronze_batch(spark, landed, c, store, as_of, stale_s, keep_board_if_empty=True)
    return run


def stream_arrivals(spark: SparkSession, folder: str, as_of=brd.AS_OF, stale_s: int = brd.STALE_S,
                    root: str | None = None, available_now: bool = True, source: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the arrival stream (to the end of the log with ``available_now``, else every
    60 s) and return the board it keeps.  Rerunning with the same ``root`` resumes from
    its checkpoint and tables."""
    root = root or new_run_dir(spark, "stream_arrivals")
    t = Tables(spark, folder)
    c = catalogue_at(spark, t, f"{root}/catalogue")
    store = V1Store(f"{root}/tables")
    writer = (response_stream(spark, folder, source, max_files_per_trigger).writeStream
              .foreachBatch(arrivals_batch(c, store, as_of, stale_s))
              .option("checkpointLocation", f"{root}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=f"{TRIGGER_S} seconds")
    query = writer.start()
    if not available_now:
        return query
    query.awaitTermination()
    return sinks.read_snapshot(spark, store.gold, GOLD_V1)
