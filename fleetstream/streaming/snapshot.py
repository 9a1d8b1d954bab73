"""A stored copy of every source table's current rows, kept up to date from the change log.

Each micro-batch stores the last change of every row it touches, with the change's position in
the log. The current state is the change with the greatest position, so neither the order of
changes nor a change read twice matters, and a delete stays as a row that outlasts older
changes. Every ``merge_every`` batches all of it is merged into a new version of the snapshot,
and readers start from the newest version. A replayed batch writes the same folders again.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetstream.operators.cdc import POSITION, normalize_changes
from fleetstream.streaming.jobs import ONE_MINUTE

KEY = ["db_table", "id"]
CHANGES = "db_table string, id string, log_file string, log_offset bigint, row_index int, log_opt string, datas string"
#: Batches between versions of the merged snapshot.
MERGE_EVERY = 20


def last_changes(changes: DataFrame) -> DataFrame:
    """The change with the greatest log position of every row of every table, deletes too."""
    last = F.max(F.struct(*POSITION, "log_opt", "datas")).alias("last")
    return changes.groupBy(*KEY).agg(last).select(*KEY, "last.*")


def newest_version(spark: SparkSession, folder: str, before: int | None = None) -> int | None:
    """Number of the newest merged version, or of the newest before batch ``before``; None if there is none."""
    try:
        versions = spark.read.parquet(f"{folder}/merged")
    except AnalysisException:
        return None
    if before is not None:
        versions = versions.where(F.col("version") < before)
    return versions.agg(F.max("version")).first()[0]


def stored_changes(spark: SparkSession, folder: str, upto: int | None = None) -> DataFrame:
    """The last change of every row as of batch ``upto``, or of the newest: a merged version and the batches after it."""
    changes = spark.read.schema(f"{CHANGES}, batch bigint").parquet(f"{folder}/batches")
    if upto is not None:
        changes = changes.where(F.col("batch") <= upto)
    version = newest_version(spark, folder, upto)
    if version is not None:
        merged = spark.read.schema(CHANGES).parquet(f"{folder}/merged/version={version}")
        changes = changes.where(F.col("batch") > version).drop("batch").unionByName(merged)
    return last_changes(changes)


def current_rows(spark: SparkSession, folder: str) -> DataFrame:
    """``db_table, id, datas`` and the log position of every row that the last change did not delete."""
    return stored_changes(spark, folder).where(F.col("log_opt") != "DELETE").select(*KEY, "datas", *POSITION)


def keep_snapshot(events: DataFrame, folder: str, checkpoint: str, merge_every: int = MERGE_EVERY,
                  trigger: dict | None = None) -> StreamingQuery:
    """Merge a stream of change-log entries into the snapshot in ``folder``, which earlier runs may have left.

    No streaming state is needed. Old versions stay, for readers that still use them; remove them by age.
    """

    def merge(batch: DataFrame, number: int) -> None:
        changes = last_changes(normalize_changes(batch))
        changes.write.mode("overwrite").parquet(f"{folder}/batches/batch={number}")
        if number and number % merge_every == 0:
            stored_changes(batch.sparkSession, folder, number).write.mode("overwrite").parquet(
                f"{folder}/merged/version={number}")

    writer = events.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint).outputMode("append")
    return writer.trigger(**(trigger or ONE_MINUTE)).start()
