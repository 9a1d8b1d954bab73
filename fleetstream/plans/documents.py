"""Document jobs: flatten JSON payloads of unknown shape."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from fleetstream.operators.documents import flatten_json
from fleetstream.sources.tables import read_table


def json_flatten(spark: SparkSession, data_dir: str, mode: str = "deep", naming: str = "path") -> DataFrame:
    """Every cached geocoder reply flattened into (id, key, value) rows."""
    docs = read_table(spark, data_dir, "geocoder_replies").select(F.col("reply_id").alias("id"), "body")
    return flatten_json(spark, docs, mode, naming)
