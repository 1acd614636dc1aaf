"""Stream jobs run to the end of the response log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from omnibus.operators import board as brd
from omnibus.plans.v4 import arrival_board
from omnibus.sources.tables import Tables
from omnibus.streaming import alerts as alert_stream
from omnibus.streaming import arrivals as arrival_stream
from omnibus.streaming import live_board


def stream_arrivals(spark: SparkSession, folder: str, as_of=brd.AS_OF, stale_s: int = brd.STALE_S) -> DataFrame:
    return arrival_stream.stream_arrivals(spark, folder, as_of, stale_s)


def stream_alerts(spark: SparkSession, folder: str, as_of=alert_stream.AS_OF) -> DataFrame:
    """Alert stream over the log, keeping the alert columns of a v4 board current."""
    t = Tables(spark, folder)
    board = arrival_board(spark, t, as_of)
    return alert_stream.stream_alerts(spark, folder, as_of, board=board)


def live_board_v4(spark: SparkSession, folder: str, as_of=brd.AS_OF, stale_s: int = brd.STALE_S) -> DataFrame:
    return live_board.stream_board(spark, folder, as_of, stale_s)
