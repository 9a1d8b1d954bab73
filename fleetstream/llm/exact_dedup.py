"""Exact de-duplication against a persistent index of text digests.

The index is a table with one row per distinct text, bucketed and sorted by
digest. A delivery of documents is reduced to one row per digest, merged with
the index without shuffling it again, and what the index lacks is appended.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, functions as F

from fleetstream.llm.common import materialise

BUCKETS = 64


def text_digest(text: Column) -> Column:
    """SHA-256 (hex) of a text with A-Z in lower case; a null text counts as an empty one."""
    folded = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.sha2(folded.cast("binary"), 256)


def create_index(spark, table: str, id_type: str = "bigint", buckets: int = BUCKETS) -> None:
    """Create an empty index table. ``buckets`` stays as it is for the life of the index."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} (digest BINARY, keep_id {id_type}) USING parquet "
              f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS")


def deduplicate(docs: DataFrame, table: str, id_col: str = "doc_id", text_col: str = "text",
                buckets: int = BUCKETS) -> DataFrame:
    """Judge every row of ``docs`` and add its new texts to the index ``table``.

    A text that the index knows keeps its earlier owner; of new equal texts the
    row with the largest id stays. Returns ``doc_id, keep_id, group_size, kept,
    text_sha256`` for every row; ``group_size`` counts the rows of this delivery
    with the same text. Repeating a delivery changes nothing. Rows without an id
    are judged too, and stay only if no row with an id has their text; repeated
    rows get equal verdicts.
    """
    spark = docs.sparkSession
    create_index(spark, table, docs.schema[id_col].dataType.simpleString(), buckets)
    digests = materialise(docs.select(F.col(id_col).alias("doc_id"),
                                      F.unhex(text_digest(F.col(text_col))).alias("digest")), "digests")
    groups = materialise(digests.groupBy("digest").agg(F.max("doc_id").alias("last_id"),
                                                       F.count("*").alias("group_size")), "digest-groups")
    index = spark.table(table)
    fresh = groups.hint("merge").join(index, "digest", "left_anti").select("digest", F.col("last_id").alias("keep_id"))
    (fresh.repartition(buckets, "digest").write.mode("append").format("parquet")
     .bucketBy(buckets, "digest").sortBy("digest").saveAsTable(table))
    owners = materialise(groups.hint("merge").join(spark.table(table), "digest")
                         .select("digest", "keep_id", "group_size"), "digest-owners")
    return (digests.join(owners, "digest")
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))
