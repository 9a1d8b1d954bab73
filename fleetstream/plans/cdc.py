"""Change-data jobs over the database change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from fleetstream.operators import cdc
from fleetstream.session import run_folder
from fleetstream.sources.tables import read_table


def _events(spark, data_dir):
    return read_table(spark, data_dir, "change_events")


def cdc_normalize(spark: SparkSession, data_dir: str, table_regex: str | None = None) -> DataFrame:
    """Every row change as a keyed JSON row image with its log position."""
    return cdc.normalize_changes(_events(spark, data_dir), table_regex)


def cdc_upsert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inserts and updates as (table, id, data) rows, every version kept."""
    return cdc.upsert_feed(cdc_normalize(spark, data_dir))


def cdc_row_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every source row, from which position of the log to which it held."""
    return cdc.row_history(cdc.normalize_changes(_events(spark, data_dir), images=True))


def cdc_latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last change per table and key; a final delete stays as a row."""
    return cdc.latest_per_key(cdc_normalize(spark, data_dir))


def cdc_key_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table -> key-column registry built from the key control table."""
    return cdc.key_registry(read_table(spark, data_dir, "key_registry"))


def cdc_normalize_with_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row changes keyed by the registry's key columns where a table is registered."""
    reg = cdc_key_registry(spark, data_dir)
    return cdc.normalize_changes(_events(spark, data_dir), registry=reg)


def cdc_merge_snapshot(spark: SparkSession, data_dir: str, db_table: str | None = None,
                       previous: str | None = None, output: str | None = None) -> DataFrame:
    """Current rows of each source table (or of ``db_table``) rebuilt from the change log.

    The snapshot is written to ``output`` (a new run folder by default). A later run
    takes that path as ``previous`` and merges its part of the log into it.
    """
    changes = cdc_normalize(spark, data_dir)
    if db_table:
        changes = changes.where(F.col("db_table") == db_table)
    path = output or f"{run_folder(spark, 'cdc_merge_snapshot')}/snapshot"
    cdc.merge_snapshot(spark.read.parquet(previous) if previous else None, changes).write.parquet(path)
    return cdc.live_rows(spark.read.parquet(path))


def change_volume_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change entries and changed rows per table and event type."""
    return cdc.volume_report(_events(spark, data_dir))
