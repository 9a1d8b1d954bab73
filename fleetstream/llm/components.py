"""Connected components of a graph given as links, for graphs larger than any single machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from fleetstream.llm.common import materialise


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``id, component`` for every id in ``links`` (``a, b``): the smallest id that its links reach.

    Alternates two rewritings until nothing changes: each node hands its larger
    neighbours, then its smaller ones, to the smallest node next to it. Chains
    shrink to stars in a few steps, and no step gathers the neighbours of a node.
    """
    stars = materialise(links.where("a <> b").select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("low"))
                        .distinct(), "links")
    before = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("id", "low").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return (stars.select("id", F.col("low").alias("component"))
                    .unionByName(stars.select(F.col("low").alias("id"), F.col("low").alias("component")).distinct()))
        before = state
        both = stars.unionByName(stars.select(F.col("low").alias("id"), F.col("id").alias("low")))
        lowest = both.groupBy("id").agg(F.min("low").alias("least"))
        large = (both.join(lowest, "id").where("low > id")
                 .select(F.col("low").alias("id"), F.least("id", "least").alias("low")).distinct())
        large = materialise(large, "large-stars")
        lowest = large.groupBy("id").agg(F.min("low").alias("least"))
        small = large.join(lowest, "id").where("low <> least").select(F.col("low").alias("id"), F.col("least").alias("low"))
        stars = materialise(small.unionByName(lowest.select("id", F.col("least").alias("low"))).distinct(), "small-stars")
