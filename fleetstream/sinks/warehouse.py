"""Warehouse tables: partitioned inserts by column name, save modes, compaction."""

from __future__ import annotations

import contextlib

from pyspark.sql import DataFrame, SparkSession


@contextlib.contextmanager
def session_setting(spark: SparkSession, key: str, value: str):
    """Set a session option for the duration of a block, then restore it."""
    old = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)


def ensure_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`{loc}")


def create_partitioned_table(spark: SparkSession, table: str, schema_ddl: str, partition_cols: list[str],
                             location: str | None = None, fmt: str = "parquet") -> None:
    """Create an empty table (if missing) partitioned by ``partition_cols``."""
    loc = f" LOCATION '{location}'" if location else ""
    parts = ", ".join(f"`{c}`" for c in partition_cols)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({schema_ddl}) USING {fmt} PARTITIONED BY ({parts}){loc}")


def compact(df: DataFrame, files: int | None = None) -> DataFrame:
    """Fewer, larger output files: exactly ``files`` partitions when given, else a
    rebalance that adaptive execution sizes to its advisory partition size (small
    inputs become one file, large ones stay split)."""
    return df.repartition(files) if files else df.hint("rebalance")


def insert_by_name(df: DataFrame, table: str, overwrite: bool = False, cluster_by: list[str] | None = None) -> None:
    """Insert ``df`` into an existing table, matching columns by name (not position).

    Overwrites replace only the partitions present in ``df`` (dynamic partition
    overwrite, set on the session for the write because ``insertInto`` ignores it
    as a writer option). ``cluster_by`` (the partition columns) adds a rebalance
    hint so each partition is written by few tasks and a large one is still split.
    """
    spark = df.sparkSession
    target_cols = spark.table(table).columns
    missing = [c for c in target_cols if c not in df.columns]
    if missing:
        raise ValueError(f"columns missing for {table}: {missing}")
    out = df.select(*target_cols)
    if cluster_by:
        out = out.hint("rebalance", *cluster_by)
    with session_setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        out.write.insertInto(table, overwrite=overwrite)


def replace_days(df: DataFrame, table: str, selected, day_col: str = "bdp_day") -> None:
    """Replace the day partitions that ``selected`` (a function of the day) accepts by the rows of ``df``.

    Selected days without rows lose their partition, so nothing of an earlier run stays.
    ``df`` is evaluated once: a day whose files are still there afterwards had no rows.
    """
    spark = df.sparkSession
    earlier = spark.table(table).inputFiles()
    insert_by_name(df, table, overwrite=True, cluster_by=[day_col])
    spark.catalog.refreshTable(table)
    for day in days_left(earlier, spark.table(table).inputFiles(), day_col):
        if selected(day):
            spark.sql(f"ALTER TABLE {table} DROP PARTITION (`{day_col}` = '{day}')")


def days_left(earlier: list[str], now: list[str], day_col: str) -> set[str]:
    """Days of the files that a write left in place, by the partition folder in their names; null days left out."""
    days = {path.rsplit(f"/{day_col}=", 1)[1].split("/", 1)[0] for path in set(earlier) & set(now)}
    return days - {"__HIVE_DEFAULT_PARTITION__"}


def save_table(df: DataFrame, table: str, mode: str = "overwrite", fmt: str = "parquet") -> None:
    """Create, replace or append to a managed table (modes overwrite, append, ignore, error)."""
    df.write.mode(mode).format(fmt).saveAsTable(table)
