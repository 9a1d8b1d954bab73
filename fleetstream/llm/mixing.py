"""Mixing sources to target weights by entropy balancing.

Every document gets a rate, the expected number of its copies in the mix. Of all
rates that meet the token constraints, entropy balancing takes those closest to
one copy of every token; they are exponentials of the constraints' multipliers,
which Newton steps on the convex dual find. Rates are then rounded into whole copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from fleetstream.llm.common import SPACES, broadcast_if_small, materialise

WEIGHTS = (5.0, 2.0, 1.0)
MOST_COPIES = 3
TOLERANCE = 1e-6
MOST_STEPS = 200


def word_count(text: Column) -> Column:
    """Number of words; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(SPACES.replace("[", "[^"))), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, most: float = MOST_COPIES) -> DataFrame:
    """Target size per source from repeating ``weights`` in the order of source names, null last.

    ``sizes`` has one row per source (``source``, ``source_size``). Targets share
    the sum of all sizes; none exceeds ``most`` times its source's size, and what
    a source cannot take is shared again by weight among the others. That is one
    common level per unit of weight: sources are capped in the order of
    ``most * size / weight`` until the level that the rest share fits under the next cap.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    ranked = sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(most))
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = by_cap.rowsBetween(Window.unboundedPreceding, -1), by_cap.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy())
    level = (total - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    open_level = F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))
    return (ranked.withColumn("level", level)
            .withColumn("level", F.first(open_level, True).over(
                by_cap.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
            .select("source", "source_size",
                    F.least(F.col("cap"), F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))).alias("target")))


def balance(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = TOLERANCE,
            most_steps: int = MOST_STEPS) -> DataFrame:
    """Solve for the tilt of each cell so that all token constraints hold.

    ``cells`` has one row per combination of the constrained columns, with its
    ``tokens``: documents that share these values share their rate, so nothing else
    about them enters the dual. ``targets`` maps a column to a table of its values
    and their ``target`` tokens. Each step takes a Newton step for the multipliers
    of one column (their block of the Hessian is diagonal: the tilted tokens of
    each value), as a distributed aggregate over all cells. Returns the cells with
    ``tilt``; the rate is its exponential. Raises if the constraints contradict each other.
    """
    state = cells.withColumn("tilt", F.lit(0.0))
    for step in range(most_steps):
        column = list(targets)[step % len(targets)]
        wanted = targets[column].select(F.col(column).alias("_value"), F.col("target").alias("_target"))
        sums = state.groupBy(F.col(column).alias("_of")).agg(F.sum(F.col("tokens") * F.exp("tilt")).alias("_tokens"))
        moves = (sums.join(wanted, F.col("_of").eqNullSafe(F.col("_value")))
                 .select("_of", F.when(F.col("_tokens") > 0, F.col("_target") / F.col("_tokens") - 1)
                         .otherwise(0.0).alias("_newton")))
        state = materialise(state.join(moves, F.col(column).eqNullSafe(F.col("_of")), "left")
                            .select(*cells.columns, (F.col("tilt") + F.greatest(F.lit(-2.0), F.least(
                                F.lit(2.0), F.coalesce("_newton", F.lit(0.0))))).alias("tilt"),
                                    F.abs(F.coalesce("_newton", F.lit(0.0))).alias("_off")), "mix-tilts")
        off = state.agg(F.max("_off")).first()[0] or 0.0
        state = state.drop("_off")
        quiet = 0 if step == 0 or off > tolerance else quiet + 1
        if quiet >= len(targets) or (step == 0 and off <= tolerance and len(targets) == 1):
            return state
    raise ValueError(f"token constraints not met after {most_steps} steps; they may contradict each other")


def whole_copies(rated: DataFrame, seed: int = 42) -> DataFrame:
    """Round ``rate`` into ``copies`` so that the sums follow the rates closely in every source.

    Documents stand in the order of source and size; each takes the whole part of
    its rate, and one more where the running sum of the remainders passes the next
    half. So every stretch of similar documents gives its share, and a source's
    total misses its target by less than about its largest document. The running
    sums are kept per stored part and continued over the parts before it, so no
    source has to fit in one task.
    """
    hashed = F.xxhash64("doc_id", F.lit(seed))
    parts = materialise(rated.withColumn("_order", hashed)
                        .repartitionByRange("source", "size", "_order")
                        .withColumn("_part", F.spark_partition_id())
                        .withColumn("_rest", F.col("rate") - F.floor("rate")), "mix-ordered")
    earlier = Window.partitionBy("source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (parts.groupBy("source", "_part").agg(F.sum("_rest").alias("_sum"))
               .select(F.col("source").alias("_of"), F.col("_part").alias("_in"),
                       F.coalesce(F.sum("_sum").over(earlier), F.lit(0.0)).alias("_before")))
    within = Window.partitionBy("source", "_part").orderBy("size", "_order", "doc_id")
    reached = F.col("_before") + F.sum("_rest").over(within.rowsBetween(Window.unboundedPreceding, 0))
    passed = F.floor(F.round(F.col("_reached"), 6) + 0.5) - F.floor(F.round(F.col("_reached") - F.col("_rest"), 6) + 0.5)
    return (parts.join(broadcast_if_small(materialise(offsets, "mix-offsets")),
                       F.col("source").eqNullSafe(F.col("_of")) & (F.col("_part") == F.col("_in")))
            .withColumn("_reached", reached)
            .withColumn("copies", F.least(F.floor("rate") + passed, F.ceil("rate")).cast("int"))
            .drop("_order", "_part", "_rest", "_of", "_in", "_before", "_reached"))


def mix_sources(docs: DataFrame, weights: tuple = WEIGHTS, most: int = MOST_COPIES, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source", keep: tuple = ()) -> DataFrame:
    """Copies of every document in a mix of its sources by ``weights``.

    Returns ``doc_id, source, size, source_size, target, rate, copies, taken`` for
    every row; ``taken`` is ``size * copies``. A null source is a source of its own,
    a null or empty text has size 0 and stays once. No document is taken more than
    ``most`` times. Reruns give equal copies. Columns named by ``keep`` come along.
    """
    sized = materialise(docs.select(*keep, F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                                    word_count(F.col(text_col)).alias("size")), "mix-sizes")
    sizes = materialise(sized.groupBy("source").agg(F.sum("size").alias("source_size")), "mix-sources")
    targets = materialise(source_targets(sizes, weights, most), "mix-targets")
    tilts = balance(sizes.withColumnRenamed("source_size", "tokens"), {"source": targets})
    rates = (tilts.select(F.col("source").alias("_s"), F.least(F.exp("tilt"), F.lit(float(most))).alias("_rate"))
             .join(targets, F.col("_s").eqNullSafe(F.col("source")))
             .select("_s", "source_size", "target", "_rate"))
    rated = (sized.join(broadcast_if_small(materialise(rates, "mix-rates")), F.col("source").eqNullSafe(F.col("_s")))
             .withColumn("rate", F.when(F.col("size") > 0, F.col("_rate")).otherwise(1.0)).drop("_s", "_rate"))
    return whole_copies(rated).withColumn("taken", F.col("size") * F.col("copies"))


def take_copies(docs: DataFrame, weights: tuple = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """``docs`` as the mix takes them: each row as often as its copies, which may be not at all.

    Copies belong to rows, so repeated ids and rows without an id enter the mix like any others. Null and empty texts
    stay once. Only numbers of copies move between tasks, a byte for each row, and no text.
    """
    rows = materialise(docs.withColumn("_row", F.monotonically_increasing_id()), "mix-rows")
    # A row's number holds its partition and, in the last 33 bits, its place there.
    part, place = F.shiftright("_row", 33).alias("_part"), F.col("_row").bitwiseAND(F.lit((1 << 33) - 1)).cast("int")
    in_order = F.array_sort(F.collect_list(F.struct("_row", F.col("copies").cast("tinyint").alias("n"))))
    copies = materialise(mix_sources(rows, weights, most, keep=("_row",)).groupBy(part)
                         .agg(in_order["n"].alias("_copies")), "mix-copies")
    return (rows.select("*", part, place.alias("_place")).join(copies, "_part")
            .withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.get("_copies", F.col("_place")).cast("int"))))
            .select(docs.columns))
