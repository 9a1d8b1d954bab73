"""Shared inputs of the jobs: the decoded ping and play tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from fleetstream.operators.decode import decode_pings, decode_plays, on_topic
from fleetstream.schemas import PING_TOPIC
from fleetstream.sources.tables import read_table


def pings(spark: SparkSession, data_dir: str, carry=(), topic: str = PING_TOPIC,
          fields: list[str] | None = None) -> DataFrame:
    """Decoded pings of ``topic`` (repeated records kept); ``fields`` limits the decoded fields."""
    raw = on_topic(read_table(spark, data_dir, "ping_messages", spread=True), topic)
    return decode_pings(raw, carry=carry, fields=fields)


def plays(spark: SparkSession, data_dir: str, carry=()) -> DataFrame:
    """Decoded plays of every record of the play table (repeated records kept)."""
    return decode_plays(read_table(spark, data_dir, "play_messages", spread=True), carry=carry)


def busiest_day(df: DataFrame, day_col: str = "bdp_day") -> str:
    """The day with the most rows (ties: the later day); the default of daily jobs.

    Robust to dirty device clocks, which put a few rows on far-past or far-future
    days. Without any day it is the first day of 1970. One row per day is aggregated; one value reaches the driver.
    """
    row = (df.where(F.col(day_col).isNotNull()).groupBy(day_col).count()
           .orderBy(F.col("count").desc(), F.col(day_col).desc()).first())
    return row[0] if row else "19700101"
