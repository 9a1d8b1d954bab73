"""Forecast of hourly counts per key from past days."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

#: Days that the forecast learns from, and the last of them, on which the weights are fitted.
HISTORY_DAYS = 12
FIT_DAYS = 3


def hourly_rates(counts: DataFrame, key: str, first: int, days: int) -> DataFrame:
    """``key, hour, own, common``: mean count in each hour of the day over ``days`` days from day ``first``; the key's
    own, and its daily mean spread like the counts of all keys together."""
    held = counts.where(F.col("day").between(first, first + days - 1))
    own = held.groupBy(key, "hour").agg((F.sum("n") / days).alias("own"))
    daily = held.groupBy(key).agg((F.sum("n") / days).alias("daily"))
    # 24 rows.
    shape = held.groupBy("hour").agg(F.sum("n").alias("n"))
    shape = shape.crossJoin(F.broadcast(shape.agg(F.sum("n").alias("all")))).select("hour", (F.col("n") / F.col("all")).alias("part"))
    hours = counts.select(key).distinct().withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    return (hours.join(own, [key, "hour"], "left").join(daily, key, "left").join(F.broadcast(shape), "hour", "left")
            .select(key, "hour", F.coalesce("own", F.lit(0.0)).alias("own"),
                    F.coalesce(F.col("daily") * F.col("part"), F.lit(0.0)).alias("common")))


def forecast_rates(counts: DataFrame, key: str, day: int, history: int = HISTORY_DAYS, fit: int = FIT_DAYS) -> DataFrame:
    """``key, hour, predicted`` for days from ``day`` on, learned from the ``history`` days before.

    ``counts`` has ``key``, ``day`` (a whole number), ``hour`` and ``n``, hours without any left out. A key's own means are
    noisy where counts are small; the shape that all keys share is steadier but may not suit the key. Each key mixes the two
    with the weight that gives the least squared error on the last ``fit`` days when learned from the days before them.
    """
    past = counts.where(F.col("day") < day)
    trial = hourly_rates(past, key, day - history, history - fit)
    days = F.explode(F.sequence(F.lit(day - fit), F.lit(day - 1)))
    seen = trial.withColumn("day", days).join(past, [key, "day", "hour"], "left").withColumn("n", F.coalesce("n", F.lit(0)))
    apart = F.col("own") - F.col("common")
    best = F.sum((F.col("n") - F.col("common")) * apart) / F.nullif(F.sum(apart * apart), F.lit(0.0))
    weights = seen.groupBy(key).agg(F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(best, F.lit(0.0)))).alias("weight"))
    return (hourly_rates(past, key, day - history, history).join(weights, key)
            .select(key, "hour", (F.col("common") + F.col("weight") * apart).alias("predicted")))
