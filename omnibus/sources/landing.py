"""Landing captured API responses as bronze rows (v1 and v4 layouts)."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from omnibus.functions.ids import stop_int
from omnibus.functions.json import envelope_heads
from omnibus.session import stage

TIMEZONE_NOTE = "Europe/Madrid"
REPEATS_IN_MEMORY = 500_000    # repeated ids that are sent to every task, about 100 MB


def distinct_responses(responses: DataFrame) -> DataFrame:
    """Captured responses with exact repeats removed (rows sharing an ``ingest_id`` are copies).

    Rows read from files are told apart by file and row number, so only ids are shuffled, never a body;
    the few ids that repeat then say which rows stay.  Rows of another origin (a stream's batch) have no
    such place and are shuffled whole.
    """
    try:
        placed = responses.select("*", F.struct("_metadata.file_path", "_metadata.row_index").alias("_place"))
    except AnalysisException as e:
        if not (e.getCondition() or "").startswith("UNRESOLVED_COLUMN"):
            raise
        return responses.dropDuplicates(["ingest_id"])
    repeated = stage(placed.groupBy(F.col("ingest_id").alias("_id")).agg(F.min("_place").alias("_first"), F.count("*").alias("_n"))
                     .filter("_n > 1").drop("_n"), "repeated-ids")
    if repeated.count() <= REPEATS_IN_MEMORY:
        repeated = F.broadcast(repeated)
    kept = placed.join(repeated, F.col("ingest_id").eqNullSafe(F.col("_id")), "left").filter("_first is null or _place = _first")
    return kept.select(responses.columns)


def _with_envelope_code(df: DataFrame, body: str) -> DataFrame:
    # Outer, as Spark filters the input of a plain explode and would parse the body for that too.
    return (df.select("*", F.explode_outer(envelope_heads(body)).alias("_h"))
              .select("*", F.col("_h.code").alias("_code"), F.col("_h.description").alias("_desc"), F.col("_h.not_ok").alias("_not_ok"))
              .drop("_h"))


def classify_arrival_calls(responses: DataFrame) -> DataFrame:
    """Arrival responses with ``failed``: a call fails on a non-200 status, or when its body
    is valid JSON whose code is not ``'00'``.  Bodies that are not JSON are not failures.
    Repeated responses are kept."""
    arr = _with_envelope_code(responses.filter(F.col("resource_kind") == "arrives"), "body")
    failed = (F.col("http_status") != 200) | F.col("_not_ok")
    return arr.withColumn("failed", failed)


def _bronze_v1(classified: DataFrame) -> DataFrame:
    return classified.select(
        "ingest_id", "ingested_at",
        F.lit("arrives").alias("endpoint"),
        stop_int(F.col("resource_key")).alias("request_stop_id"),
        F.col("resource_key").alias("request_key"),
        F.col("_code").alias("api_code"),
        F.col("_desc").alias("api_description"),
        F.col("body").alias("payload_json"),
    )


def arrival_polls(responses: DataFrame) -> DataFrame:
    """The rows of :func:`land_arrivals` with repeated responses still in them.

    Jobs that keep only small parsed values read these and drop the repeats at the end, or
    not at all where they aggregate by key, so that no response body is shuffled.
    """
    return _bronze_v1(classify_arrival_calls(responses).filter(~F.col("failed")).drop("_not_ok"))


def land_arrivals(responses: DataFrame) -> DataFrame:
    """v1 bronze: every arrival call that did not fail, including empty arrival lists and
    bodies that are not JSON (those are left for quarantine)."""
    return arrival_polls(distinct_responses(responses.filter(F.col("resource_kind") == "arrives")))


def failed_arrival_calls(responses: DataFrame) -> DataFrame:
    """The failed arrival calls with their status and code, for the landing report."""
    return distinct_responses(
        classify_arrival_calls(responses).filter(F.col("failed"))
        .select("ingest_id", "ingested_at", "resource_key", "http_status", F.col("_code").alias("api_code")))


def land_raw(responses: DataFrame, timezone_note: str = TIMEZONE_NOTE) -> DataFrame:
    """v4 bronze: every distinct response of every kind with its payload hash.

    ``api_code`` and ``api_description`` come from a JSON body's top level (NULL for
    bodies that are not JSON or lack them); equal bodies share ``content_sha256``.
    """
    df = _with_envelope_code(distinct_responses(responses), "body")
    return df.select(
        "ingest_id", "ingested_at", "source_system", "resource_kind", "resource_key", "http_status",
        F.col("_code").alias("api_code"), F.col("_desc").alias("api_description"),
        F.col("body").alias("payload"),
        F.sha2(F.col("body"), 256).alias("content_sha256"),
        F.lit(timezone_note).alias("timezone_note"),
    )
