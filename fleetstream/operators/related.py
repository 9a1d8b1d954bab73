"""Items that the same users chose."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from fleetstream.sinks.files import stored

#: Items of a user that one task pairs with all items of that user.
BLOCK = 200


def related_items(choices: DataFrame, user: str, item: str, top: int = 10, block: int = BLOCK) -> DataFrame:
    """``item, rank, related, shared_users, users``: for each item the ``top`` others with most users in common, equal
    ones in code-point order.

    Every user counts in full. The items of a very active user are cut into blocks, each of which meets all items of the
    user in a task of its own.
    """
    chosen = stored(choices.select(F.col(user).alias("user"), F.col(item).alias("item")).where(
        "user is not null and item is not null").distinct(), "choices")
    # Numbers in the order of the names stand in for long names while pairs are counted.
    items = stored(chosen.groupBy("item").agg(F.count(F.lit(1)).alias("users")).orderBy("item")
                   .withColumn("k", F.monotonically_increasing_id()), "items")
    sizes = chosen.groupBy("user").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
    numbered = stored(chosen.join(items, "item").select("user", "k").join(sizes, "user"), "numbered-choices")
    left = numbered.select("user", F.pmod(F.xxhash64("k"), "blocks").cast("int").alias("block"), F.col("k").alias("a"))
    right = numbered.select("user", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.col("k").alias("b"))
    shared = left.join(right, ["user", "block"]).where("a <> b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared_users"))
    order = Window.partitionBy("a").orderBy(F.desc("shared_users"), "b")
    best = shared.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    named = items.select(F.col("k").alias("a"), "item", "users")
    others = items.select(F.col("k").alias("b"), F.col("item").alias("related"))
    return best.join(named, "a").join(others, "b").select("item", "rank", "related", "shared_users", "users")
