"""Geographic operators: bounding boxes, geohash tagging, zone membership and
nearest-place lookup, all as equi-joins on grid cells (never cross joins)."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, functions as F

from fleetstream.functions.geohash import geohash
from fleetstream.sinks.files import stored

# Service-area bounding boxes: (min longitude, max longitude, min latitude, max latitude).
BOXES = {
    "country": (73.66, 135.05, 3.86, 53.55),
    "city": (115.25, 117.30, 39.26, 41.03),
    "campus": (116.3, 116.399999, 40.06, 40.069999),
}

# Mean earth radius in metres used for great-circle distances.
EARTH_RADIUS_M = 6371008.8
METRES_PER_DEGREE = EARTH_RADIUS_M * math.pi / 180.0


def in_box(lng: Column, lat: Column, box: str | tuple = "country") -> Column:
    """True when both coordinates lie in the box, bounds inclusive; false or null otherwise."""
    x0, x1, y0, y1 = BOXES[box] if isinstance(box, str) else box
    return lng.between(x0, x1) & lat.between(y0, y1)


def haversine_m(lng1: Column, lat1: Column, lng2: Column, lat2: Column) -> Column:
    """Great-circle distance in metres."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dl = F.radians(lng2) - F.radians(lng1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def with_geohash(df: DataFrame, lng: str = "lng", lat: str = "lat", length: int = 8,
                 out: str = "cell") -> DataFrame:
    """Add the geohash cell of (``lng``, ``lat``) doubles as ``out`` (null when invalid)."""
    return df.withColumn(out, geohash(lng, lat, length))


# ---------------------------------------------------------------------------
# Broadcast with a size check
# ---------------------------------------------------------------------------

# Lookup tables larger than this are joined by shuffle instead of broadcast.
BROADCAST_MAX_ROWS = 1_000_000
BROADCAST_MAX_BYTES = 200_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                       max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Hint a broadcast only after measuring the table; larger tables are left to a shuffle join.

    Derived lookup tables (grouped cell arrays) have no reliable size statistics,
    so one small aggregate counts the rows and the bytes they take as JSON, which
    is about their size in memory: that is the proof of the bound.
    """
    size = F.sum(F.octet_length(F.to_json(F.struct("*"))))
    row = df.agg(F.count(F.lit(1)).alias("n"), size.alias("bytes")).first()
    small = row["n"] <= max_rows and (row["bytes"] or 0) <= max_bytes
    return F.broadcast(df) if small else df


# ---------------------------------------------------------------------------
# Nearest place within a radius
# ---------------------------------------------------------------------------

def grid_size_deg(radius_m: float) -> float:
    """Cell width in degrees: at least one radius of latitude, and a whole number of cells round the globe."""
    return 360.0 / max(1, math.floor(360.0 * METRES_PER_DEGREE / radius_m))


def cell_ix(lng: Column, g: float) -> Column:
    """Grid column of a longitude on cells ``g`` degrees wide (wrapping at 180)."""
    n = round(360.0 / g)
    return F.pmod(F.floor((lng + F.lit(180.0)) / F.lit(g)), F.lit(n)).cast("long")


def cell_iy(lat: Column, g: float) -> Column:
    """Grid row of a latitude on cells ``g`` degrees high."""
    return F.floor((lat + F.lit(90.0)) / F.lit(g)).cast("long")


def near_cells(places: DataFrame, radius_m: float, cell_m: float | None = None) -> DataFrame:
    """Copy every place (``plng, plat``) into each grid cell ``ix, iy`` that its radius-box touches.

    A point then only looks in its own cell: any place within the radius of the point has a copy there. The box widens
    in longitude with latitude. Cells are ``cell_m`` wide, or else one radius; wider ones need fewer copies.
    """
    g = grid_size_deg(cell_m or radius_m)
    dlat = radius_m / METRES_PER_DEGREE
    cos_edge = F.cos(F.radians(F.least(F.abs(F.col("plat")) + F.lit(dlat), F.lit(90.0))))
    dlng = F.least(F.lit(radius_m) / (F.lit(METRES_PER_DEGREE) * F.greatest(cos_edge, F.lit(1e-9))), F.lit(180.0))
    ix0 = F.floor((F.col("plng") - dlng + F.lit(180.0)) / F.lit(g)).cast("long")
    ix1 = F.floor((F.col("plng") + dlng + F.lit(180.0)) / F.lit(g)).cast("long")
    iy0 = F.floor((F.col("plat") - F.lit(dlat) + F.lit(90.0)) / F.lit(g)).cast("long")
    iy1 = F.floor((F.col("plat") + F.lit(dlat) + F.lit(90.0)) / F.lit(g)).cast("long")
    n = round(360.0 / g)
    return (places.withColumn("ix", F.explode(F.sequence(ix0, ix1)))
            .withColumn("iy", F.explode(F.sequence(iy0, iy1)))
            .withColumn("ix", F.pmod("ix", F.lit(n))))


def place_index(places: DataFrame, radius_m: float, payload: list[str]) -> DataFrame:
    """Grid cells -> candidate places with their ``payload`` columns, exact for lookups within ``radius_m``."""
    cand = F.struct(F.col("plng"), F.col("plat"), *[F.col(c) for c in payload])
    return near_cells(places, radius_m).groupBy("ix", "iy").agg(F.collect_list(cand).alias("cands"))


def nearest_place(points: DataFrame, places: DataFrame, radius_m: float = 500.0,
                  payload: list[str] | None = None, lng: str = "lng", lat: str = "lat",
                  order: list[str] | None = None, prefix: str = "place_") -> DataFrame:
    """Add the nearest place within ``radius_m`` to every point (nulls when none; rows stay).

    ``places`` needs ``plng, plat`` (doubles) and the ``payload`` columns. Ties on
    distance are broken by ``order`` (default: the payload) then the coordinates.
    The point side is never shuffled when the cell index is small enough to
    broadcast; the nearest candidate is chosen per row with array functions.
    """
    payload = payload or [c for c in places.columns if c not in ("plng", "plat")]
    order = order or payload
    g = grid_size_deg(radius_m)
    # Places at the same point are at the same distance from every point, so only the
    # first of them by ``order`` can win: keep that one (an exact reduction, folded
    # map-side, which also defuses many rows sharing a default coordinate).
    first = F.min(F.struct(*[F.col(o) for o in order], *[F.col(p).alias(f"__p_{p}") for p in payload]))
    places = (places.groupBy("plng", "plat").agg(first.alias("__f"))
              .select("plng", "plat", *[F.col(f"__f.__p_{p}").alias(p) for p in payload]))
    # Stored, so that measuring the index and joining it do not both build it, nor each batch of a stream.
    index = broadcast_if_small(stored(place_index(places, radius_m, payload), "place-index"))
    pts = points.withColumn("ix", cell_ix(F.col(lng), g)).withColumn("iy", cell_iy(F.col(lat), g))
    joined = pts.join(index, ["ix", "iy"], "left")
    x, y = F.col(lng), F.col(lat)

    def scored(c):
        d = haversine_m(x, y, c.getField("plng"), c.getField("plat"))
        return F.struct(d.alias("d"), *[c.getField(o).alias(f"o_{o}") for o in order],
                        c.getField("plng").alias("o_plng"), c.getField("plat").alias("o_plat"),
                        *[c.getField(p).alias(f"v_{p}") for p in payload])
    within = F.filter(F.transform(F.coalesce("cands", F.array()), scored),
                      lambda s: s.getField("d") <= F.lit(radius_m))
    best = F.array_min(within)
    out = joined.withColumn("__best", F.when(x.isNotNull() & y.isNotNull(), best))
    for p in payload:
        out = out.withColumn(f"{prefix}{p}", F.col("__best").getField(f"v_{p}"))
    return out.withColumn(f"{prefix}distance_m", F.col("__best").getField("d")).drop("ix", "iy", "cands", "__best")


# ---------------------------------------------------------------------------
# Zone membership by geohash cells of several lengths
# ---------------------------------------------------------------------------

def zone_matches(points: DataFrame, zones: DataFrame, lengths: list[int], lng: str = "lng",
                 lat: str = "lat") -> DataFrame:
    """Add ``zones``: array of ``(zone_id, kind)`` whose cell equals the point's geohash prefix.

    One broadcast left join per cell length present among the zones (at most 12),
    each against the zones of that length grouped by lower-cased cell, so the point
    side is never shuffled and a point in no zone keeps one row.
    """
    top = max(lengths) if lengths else 1
    pts = points.withColumn("__cell", geohash(lng, lat, top))
    z = zones.select(F.lower("cell").alias("zcell"), F.struct("zone_id", "kind").alias("z"))
    cols = []
    for n in sorted(set(lengths)):
        zn = (z.where(F.length("zcell") == n).groupBy("zcell").agg(F.collect_list("z").alias(f"__z{n}"))
              .withColumnRenamed("zcell", f"__k{n}"))
        pts = pts.withColumn(f"__k{n}", F.substring("__cell", 1, n))
        pts = pts.join(broadcast_if_small(zn), f"__k{n}", "left").drop(f"__k{n}")
        cols.append(F.coalesce(F.col(f"__z{n}"), F.array().cast("array<struct<zone_id:bigint,kind:string>>")))
    matches = F.concat(*cols) if cols else F.array().cast("array<struct<zone_id:bigint,kind:string>>")
    out = pts.withColumn("zones", F.when(F.col("__cell").isNotNull(), matches)
                         .otherwise(F.array().cast("array<struct<zone_id:bigint,kind:string>>")))
    return out.drop("__cell", *[f"__z{n}" for n in set(lengths)])


def zone_lengths(zones: DataFrame) -> list[int]:
    """Distinct cell lengths among the zones (at most 12 small integers reach the driver)."""
    return sorted(r[0] for r in zones.select(F.length("cell")).distinct().collect()
                  if r[0] is not None and 1 <= r[0] <= 12)
