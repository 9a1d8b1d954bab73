"""How many things are in which state at every full hour, from the times at which they report a state."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from fleetstream.sinks.files import stored

HOUR_MS = 3_600_000


def hourly_states(reports: DataFrame, key: str, state: list[str], order: list[str]) -> DataFrame:
    """``hour, <state>, n``: how many keys are in each state at every full hour, only states that some key is in.

    ``reports`` has ``key``, ``ms`` (when the state began, epoch milliseconds), ``timestamp`` (when it became known), the
    ``state`` columns and further columns of ``order``, which decides between reports of the same ``ms``. A key keeps its
    last state through hours without reports. Hours run from the first to the last ``timestamp``.

    Only changes of state are counted, and added up over time per state, so the work grows with the reports and not with
    keys times hours.
    """
    last = F.max(F.struct("ms", *order, *state)).alias("last")
    # The first full hour that sees the report. Of the reports between two hours only the last one is ever seen.
    seen = F.expr(f"(ms + {HOUR_MS - 1}) div {HOUR_MS}").alias("hour")
    held = stored(reports.groupBy(key, seen).agg(last, F.min("timestamp").alias("low"), F.max("timestamp").alias("high")),
                  "hourly-states")
    low, high = held.agg(F.ceil(F.unix_micros(F.min("low")) / (1000 * HOUR_MS)),
                         F.floor(F.unix_micros(F.max("high")) / (1000 * HOUR_MS))).first()
    low, high = low or 0, -1 if high is None else high
    held = (held.where(F.col("hour") <= high).groupBy(key, F.greatest("hour", F.lit(low)).alias("hour"))
            .agg(F.max("last").alias("last")))
    earlier = F.lag(F.struct(*[f"last.{c}" for c in state])).over(Window.partitionBy(key).orderBy("hour"))
    moves = held.select("hour", F.struct(*[f"last.{c}" for c in state]).alias("to"), earlier.alias("from"))
    changes = (moves.select("hour", F.explode(F.array(F.struct("to", F.lit(1).alias("d")),
                                                      F.struct(F.col("from").alias("to"), F.lit(-1).alias("d")))).alias("c"))
               .where("c.to is not null").groupBy("hour", "c.to").agg(F.sum("c.d").alias("d")).where("d <> 0"))
    by_time = Window.partitionBy("to").orderBy("hour")
    until = F.coalesce(F.lead("hour").over(by_time) - 1, F.lit(high))
    levels = changes.select("to", "hour", F.sum("d").over(by_time).alias("n"), until.alias("until")).where("n > 0")
    every = levels.select(F.explode(F.sequence("hour", "until")).alias("hour"), "to.*", "n")
    return every.withColumn("hour", F.timestamp_seconds(F.col("hour") * (HOUR_MS // 1000)))
