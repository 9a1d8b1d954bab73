"""Exact medians of groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from fleetstream.sinks.files import stored

#: Values that are looked at together once the range of the median is known.
RANGE = 1 << 16


def exact_medians(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """``<keys>, n, median`` of a column of whole numbers; of an even number of rows the mean of the middle two.

    Equal values are counted first. Counts by ranges of values then show in which range the middle stands, and only the
    values of that range, ``RANGE`` at most, are put in order. No task holds all values of a group.
    """
    counts = stored(df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("n")), "value-counts")
    counts = counts.withColumn("range", F.expr(f"{value} div {RANGE}"))
    ranges = counts.groupBy(*keys, "range").agg(F.sum("n").alias("in_range"))
    group = Window.partitionBy(*keys)
    ranges = ranges.withColumns({"total": F.sum("in_range").over(group),
                                 "upto": F.sum("in_range").over(group.orderBy("range"))})
    low, high = F.expr("(total + 1) div 2"), F.expr("total div 2 + 1")
    middle = ranges.where((F.col("upto") >= low) & (F.col("upto") - F.col("in_range") < high))
    names = [F.col(k).alias(f"__{k}") for k in keys]
    middle = middle.select(*names, F.col("range").alias("__range"), "total", (F.col("upto") - F.col("in_range")).alias("before"))
    same = [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys] + [F.col("range") == F.col("__range")]
    within = counts.join(middle, same)
    upto = F.col("before") + F.sum("n").over(Window.partitionBy(*keys, "range").orderBy(value))
    placed = within.withColumn("upto", upto)

    def at(place):
        return F.max(F.when((F.col("upto") >= place) & (F.col("upto") - F.col("n") < place), F.col(value)))

    return (placed.groupBy(*keys, F.col("total")).agg(((at(low) + at(high)) / 2).alias("median"))
            .select(*keys, F.col("total").alias("n"), "median"))
