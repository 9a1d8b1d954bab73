"""Batch readers for the Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, spread: bool = False) -> DataFrame:
    """Read one table of ``data_dir`` (``<data_dir>/<name>.parquet``).

    ``spread`` is for tables whose rows are expensive to process (JSON payloads):
    see ``spread_narrow``.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    return spread_narrow(df) if spread else df


def spread_narrow(df: DataFrame) -> DataFrame:
    """Redistribute an input that has fewer scan splits than the cluster has cores.

    A Parquet file is split by row groups, so a small table written as one or two
    large row groups is read by one or two tasks, and everything fused into the
    scan stage (JSON decoding) runs on those tasks alone. A round-robin
    repartition to the default parallelism spreads that work. Large inputs
    already have more splits than cores and are returned unchanged, so this never
    adds a shuffle at scale.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:  # sessions without a local context (Spark Connect): leave the input as it is
        return df
    return df.repartition(cores) if splits < cores else df


def scan_table(spark: SparkSession, table: str, columns: list[str] | None = None) -> DataFrame:
    """Read a catalog table, whole or through a list of SQL expressions."""
    df = spark.table(table)
    return df.selectExpr(*columns) if columns else df


def scan_table_filtered(df: DataFrame, condition, columns: list[str], storage_level=None) -> DataFrame:
    """Filter first, then project: the predicate may use columns that the projection drops.

    Written as ``where`` before ``select`` so Catalyst pushes the predicate into the
    scan and prunes every column that neither the filter nor the projection uses.
    ``storage_level`` optionally persists the result for reuse.
    """
    out = df.where(condition).selectExpr(*columns)
    return out.persist(storage_level) if storage_level is not None else out
