"""Previous row per key, safe for hot keys.

``Window.partitionBy(key)`` puts every row of a key into one task; a fallback
vehicle code with a tenth of all trips would then be sorted by a single task.
Here the window runs per ``(key, time bucket)`` instead, which bounds each task by
the bucket width. The first row of a bucket takes its predecessor from the last
row of the nearest earlier non-empty bucket of the same key: that carry step
works on one summary row per ``(key, bucket)`` and is joined back on the same
``(key, bucket)`` partitioning, so the big side is shuffled once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def previous_in_key(df: DataFrame, key: str, order: list[str], bucket: Column | str,
                    carry: list[str]) -> DataFrame:
    """Add ``prev_<c>`` for each ``c`` in ``carry``: values of the previous row of the same key.

    ``order`` must be unique within a key, and ``bucket`` must not decrease along
    ``order`` (for example the hour of the first order column). ``bucket`` may name
    an existing column: input already partitioned by ``(key, bucket)`` is then not
    shuffled again. Rows with no previous row get nulls.
    """
    if isinstance(bucket, str):
        b = bucket
        rows = df
    else:
        b = "__bucket"
        rows = df.withColumn(b, bucket)
    w = Window.partitionBy(key, b).orderBy(*order)
    prev = {c: F.lag(c).over(w) for c in carry}
    rows = rows.withColumn("__first", F.row_number().over(w) == 1)
    for c, expr in prev.items():
        rows = rows.withColumn(f"prev_{c}", expr)

    last = F.max(F.struct(*[F.col(o) for o in order], *[F.col(c).alias(f"__last_{c}") for c in carry]))
    summary = rows.groupBy(key, b).agg(last.alias("__last"))
    wb = Window.partitionBy(key).orderBy(b)
    summary = summary.select(key, b, F.lag("__last").over(wb).alias("__before"))

    joined = rows.join(summary, [key, b], "left")
    out = joined
    for c in carry:
        out = out.withColumn(f"prev_{c}", F.when(F.col("__first"), F.col("__before").getField(f"__last_{c}"))
                             .otherwise(F.col(f"prev_{c}")))
    return out.drop("__first", "__before") if isinstance(bucket, str) else out.drop(b, "__first", "__before")
