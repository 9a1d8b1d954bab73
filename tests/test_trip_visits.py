"""Visits of single trips."""

from __future__ import annotations

from fleetstream.streaming.visits import trip_visits


def test_visits_of_a_trip(spark):
    pings = [(5, 1, 0, 0, [7]), (1, 1, 0, 1, [7]), (2, 1, 0, 2, [7, 8]), (3, 1, 0, 3, [7]), (3, 2, 0, 4, [])]
    trips = spark.createDataFrame([("a", pings), ("b", [(1, 1, 0, 5, [])])], "orderCode string, pings array<struct<ms: bigint, "
                                  "sent: bigint, part: bigint, place: bigint, zones: array<bigint>>>")
    none = (None, None, None, None)
    assert {tuple(r) for r in trip_visits(trips).collect()} == {
        ("a", *none), ("a", 7, 1, 2, 2), ("a", 7, 5, 5, 1), ("a", 8, 2, 2, 1), ("b", *none)}
