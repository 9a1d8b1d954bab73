"""Where and when vehicles stand idle between trips, and which idle vehicle is nearest to a point at a time.

An idle spell is looked up by its grid cell and by time slots about as long as itself: a spell touches at most two
slots of its length, and a moment lies in one slot of each length. So a lookup meets only vehicles that stood nearby
at about that time, however long the history is. Lookups are copied into the cells around them, not the spells, which
are far more.

Where many vehicles stand, most trips have one close by. So a small part of the radius is searched first, and the whole
radius only for trips that found none there: else each trip would be compared with every vehicle within the radius.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from fleetstream.operators.geo import cell_ix, cell_iy, grid_size_deg, haversine_m, near_cells
from fleetstream.sinks.files import stored

#: Lengths of time slots in milliseconds: an hour, eight hours and so on to 30 years.
SLOTS = [3_600_000 * 8 ** k for k in range(7)]
#: Spells that have not ended, or are longer than every slot: one per vehicle, but for wrong clocks.
OPEN = len(SLOTS)
#: The first search covers the radius divided by this, and so a 64th of the area.
CLOSER = 8


def idle_spells(trips: DataFrame) -> DataFrame:
    """Spells in which each ``vehicle`` stands at the end (``plng, plat``) of its latest-ending trip.

    ``trips`` has ``vehicle, orderCode, began, ended, plng, plat``. A spell starts at ``since``. The vehicle is free for a
    trip that begins in it before ``next_end`` and ends by ``free_until`` (null: without end): recorded trips of one vehicle
    may overlap. Of trips that end together the one with the greatest ``orderCode`` counts.
    """
    latest_first = Window.partitionBy("vehicle").orderBy(F.desc("ended"), F.desc("orderCode"))
    later = latest_first.rowsBetween(Window.unboundedPreceding, -1)
    spells = trips.select("vehicle", "plng", "plat", F.col("ended").alias("since"),
                          F.lag("ended").over(latest_first).alias("next_end"), F.min("began").over(later).alias("free_until"))
    return spells.where("(next_end is null or next_end > since) and (free_until is null or free_until >= since)")


def _slot(size: int, ms):
    """The time slot of a length in which a moment lies; all of time is one slot of size ``OPEN``."""
    at = F.floor(ms / F.lit(SLOTS[size])).cast("long") if size < OPEN else F.lit(0).cast("long")
    return F.struct(F.lit(size).alias("size"), at.alias("at"))


def nearest_idle(trips: DataFrame, spells: DataFrame, radius_m: float) -> DataFrame:
    """``trips`` (``orderCode, began, ended, lng, lat``; one row per ``orderCode``) with the ``vehicle`` that was free for
    the whole trip and stood nearest to its start, and its ``distance_m``.

    Both are null if none stood within ``radius_m``; of equally near ones the smallest code is taken.
    """
    since, until = F.col("since"), F.least("next_end", "free_until")
    fitting = [F.when(until - since <= length, F.array_distinct(F.array(_slot(k, since), _slot(k, until))))
               for k, length in enumerate(SLOTS)]
    spells = stored(spells.withColumn("slots", F.coalesce(*fitting, F.array(_slot(OPEN, None)))), "idle-spells")
    # Few histories are long enough for every length of slot, and a trip is looked up once per length.
    sizes = [r.size for r in spells.select(F.col("slots")[0]["size"].alias("size")).distinct().collect()]

    close = stored(_nearest_within(trips, spells, sizes, radius_m / CLOSER), "close-vehicles")
    others = trips.join(close, "orderCode", "left_anti")
    best = close.unionByName(_nearest_within(others, spells, sizes, radius_m))
    return trips.select("orderCode").join(best, "orderCode", "left").select("orderCode", "best.vehicle", "best.distance_m")


def _nearest_within(trips: DataFrame, spells: DataFrame, sizes: list[int], radius_m: float) -> DataFrame:
    """The ``best`` vehicle (``distance_m, vehicle``) of each ``orderCode`` that has a free one within ``radius_m``.

    ``spells`` have ``slots`` of the lengths ``sizes``. Cells are four times as wide as the radius, so that a trip is
    copied into few of them.
    """
    g = grid_size_deg(4 * radius_m)
    s = spells.select("*", cell_ix(F.col("plng"), g).alias("ix"), cell_iy(F.col("plat"), g).alias("iy"),
                      F.inline("slots")).drop("slots").alias("s")
    moments = F.array(*[_slot(k, F.col("began")) for k in sizes or [OPEN]])
    around = near_cells(trips.withColumnsRenamed({"lng": "plng", "lat": "plat"}), radius_m, 4 * radius_m)
    t = around.select("*", F.inline(moments)).alias("t")
    free = F.expr("t.ix = s.ix and t.iy = s.iy and t.size = s.size and t.at = s.at "
                  "and t.began >= s.since and (s.next_end is null or t.began < s.next_end) "
                  "and (s.free_until is null or t.ended <= s.free_until)")
    metres = haversine_m(F.col("t.plng"), F.col("t.plat"), F.col("s.plng"), F.col("s.plat"))
    near = t.join(s, free).select("t.orderCode", metres.alias("distance_m"), "s.vehicle").where(F.col("distance_m") <= radius_m)
    return near.groupBy("orderCode").agg(F.min(F.struct("distance_m", "vehicle")).alias("best"))
