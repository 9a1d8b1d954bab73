"""Idle vehicles are found over cell borders with few copies."""

from __future__ import annotations

from pyspark.sql import functions as F

from fleetstream.operators import idle
from fleetstream.operators.geo import near_cells
from fleetstream.operators.idle import nearest_idle

SPELLS = "vehicle string, plng double, plat double, since bigint, next_end bigint, free_until bigint"
TRIPS = "orderCode string, began bigint, ended bigint, lng double, lat double"


def test_wide_cells_need_fewer_copies(spark):
    places = spark.range(400).select("id", (F.lit(116.0) + F.col("id") * 0.0013).alias("plng"), F.lit(39.9).alias("plat"))
    assert near_cells(places, 500.0, 1000.0).count() < near_cells(places, 500.0).count() / 2


def test_idle_vehicles_across_cells(spark):
    """Vehicles at all sides of a trip, near and just too far; one rides at the time."""
    spells = [("far", 116.3, 39.9046, 0, None, None), ("east", 116.3055, 39.9, 0, None, None),
              ("busy", 116.3001, 39.9, 0, 50, None), ("west", 116.2950, 39.9, 0, None, None)]
    spells = spark.createDataFrame(spells, "vehicle string, plng double, plat double, since bigint, next_end bigint, free_until bigint")
    trips = [("t", 100, 200, 116.3, 39.9), ("early", 20, 30, 116.3, 39.9), ("none", 100, 200, 10.0, 10.0)]
    trips = spark.createDataFrame(trips, "orderCode string, began bigint, ended bigint, lng double, lat double")
    found = {r.orderCode: r.vehicle for r in nearest_idle(trips, spells, 500.0).collect()}
    assert found == {"t": "west", "early": "busy", "none": None}


def test_whole_radius_only_for_trips_without_a_close_vehicle(spark, monkeypatch):
    """Trips in a crowd of vehicles are not compared with all of it."""
    searched, search = [], idle._nearest_within

    def seen(trips, *rest):
        searched.append(sorted(r.orderCode for r in trips.collect()))
        return search(trips, *rest)

    monkeypatch.setattr(idle, "_nearest_within", seen)
    crowd = [(f"v{k:02}", 116.3 + k * 0.0001, 39.9, 0, None, None) for k in range(40)]
    trips = [("amid", 100, 200, 116.30201, 39.9), ("beside", 100, 200, 116.3, 39.902)]
    found = nearest_idle(spark.createDataFrame(trips, TRIPS), spark.createDataFrame(crowd, SPELLS), 500.0)
    assert {r.orderCode: r.vehicle for r in found.collect()} == {"amid": "v20", "beside": "v00"}
    assert searched == [["amid", "beside"], ["beside"]]


def test_odd_trips_and_spells(spark):
    """Missing codes and points find nothing, a code that comes twice has the nearest of both, equally near ones the first."""
    spells = [("b", 116.3, 39.9, 0, None, None), ("a", 116.3, 39.9, 0, None, None), ("c", 116.304, 39.9, 0, 10 ** 10, None),
              (None, 116.4, 39.9, 0, None, None), ("lost", None, None, 0, None, None)]
    trips = [(None, 100, 200, 116.3, 39.9), ("twice", 100, 200, 116.3041, 39.9), ("twice", 100, 200, 116.3, 39.9),
             ("nowhere", 100, 200, None, None), ("never", None, None, 116.3, 39.9), ("unnamed", 100, 200, 116.4, 39.9)]
    trips, spells = spark.createDataFrame(trips, TRIPS), spark.createDataFrame(spells, SPELLS)
    found = sorted(((r.orderCode or "", r.vehicle, r.distance_m) for r in nearest_idle(trips, spells, 500.0).collect()), key=str)
    assert found == [("", None, None), ("never", None, None), ("nowhere", None, None), ("twice", "a", 0.0),
                     ("twice", "a", 0.0), ("unnamed", None, 0.0)]
    assert {(r.vehicle, r.distance_m) for r in nearest_idle(trips, spells.limit(0), 500.0).collect()} == {(None, None)}
