"""The source mix moves numbers of copies between tasks, not texts."""

from pyspark.sql import functions as F

from fleetstream.llm.mixing import take_copies
from fleetstream.sinks.warehouse import session_setting


def test_large_mixes_shuffle_no_text(spark):
    docs = spark.range(0, 40_000, 1, 2).select(
        F.col("id").alias("doc_id"), F.concat(F.lit("s"), F.col("id") % 3).alias("source"),
        F.repeat(F.lit("word "), (F.col("id") % 50).cast("int")).alias("text"))
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "40000"):
        mixed = take_copies(docs)
        plan = mixed._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert mixed.where("text = ''").count() == 800
