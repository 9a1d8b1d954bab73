"""Parked vehicles, trip flows, hotspot usage, related videos and the demand forecast against plain Python."""

from __future__ import annotations

import math
import os
import random
import statistics
from collections import Counter, defaultdict

import pytest

from fleetstream.functions.geohash import ALPHABET
from fleetstream.operators.idle import idle_spells, nearest_idle
from fleetstream.operators.median import exact_medians
from fleetstream.operators.related import related_items
from fleetstream.plans.common import pings


def cell(lng: str | None, lat: str | None, length: int) -> str | None:
    """Geohash by halving the range of longitude and latitude in turn."""
    try:
        point = [float(lng), float(lat)]
    except (TypeError, ValueError):
        return None
    spans, code = [(-180.0, 180.0), (-90.0, 90.0)], 0
    if not all(low <= v <= high for v, (low, high) in zip(point, spans)):
        return None
    for k in range(5 * length):
        low, high = spans[k % 2]
        middle = (low + high) / 2
        upper = point[k % 2] >= middle
        spans[k % 2] = (middle, high) if upper else (low, middle)
        code = 2 * code + upper
    return "".join(ALPHABET[code >> 5 * k & 31] for k in reversed(range(length)))


@pytest.fixture(params=["sf0.001", "odd"])
def data_dir(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def used_pings(spark, data_dir) -> list:
    rows = pings(spark, data_dir, carry=["partition", "offset"]).collect()
    return [(int(r.ctTime), r.timestamp, r.partition, r.offset, r) for r in rows
            if r.orderCode is not None and (r.ctTime or "").isdigit() and int(r.ctTime) > 0]


def test_medians_of_large_groups(spark):
    rng = random.Random(3)
    rows = [("hot" if k % 3 else None, rng.choice([rng.randint(0, 10 ** 9), 65_535, 65_536, 70_000])) for k in range(2_001)]
    rows += [("two", 0), ("two", 10 ** 12), ("one", 7)]
    found = exact_medians(spark.createDataFrame(rows, "k string, v bigint"), ["k"], "v").collect()
    want = {k: statistics.median(v for q, v in rows if q == k) for k in {k for k, _ in rows}}
    assert {r.k: r["median"] for r in found} == want
    assert {r.k: r.n for r in found} == Counter(k for k, _ in rows)


def climb(cells: dict[tuple[int, int], tuple[str, int]]) -> dict[str, str]:
    """Hotspot of each cell, by stepping to the fullest neighbour; ``cells`` has name and count by place."""
    def step(at):
        beside = [((at[0] + dx) % (1 << 18), at[1] + dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)]
        return min((b for b in beside if b in cells), key=lambda b: (-cells[b][1], cells[b][0]))

    out = {}
    for at, (name, _) in cells.items():
        while step(at) != at:
            at = step(at)
        out[name] = cells[at][0]
    return out


@pytest.mark.parametrize("block", [200, 3])
def test_related_items_of_a_very_active_user(spark, block):
    rows = [("busy", f"v{k}") for k in range(150)] + [(f"u{k % 40}", f"v{k * k % 150}") for k in range(400)] + [(None, "v1"), ("u1", None)]
    played = defaultdict(set)
    for user, video in rows:
        if user and video:
            played[video].add(user)
    want = set()
    for a, users in played.items():
        others = sorted((-len(users & more), b) for b, more in played.items() if b != a and users & more)[:10]
        want |= {(a, rank, b, -n, len(users)) for rank, (n, b) in enumerate(others, 1)}
    found = related_items(spark.createDataFrame(rows * 2, "user string, video string"), "user", "video", block=block)
    assert set(map(tuple, found.collect())) == want


def metres(a, b):
    """Great-circle distance between two points of longitude and latitude."""
    (x1, y1), (x2, y2) = [tuple(map(math.radians, p)) for p in (a, b)]
    h = math.sin((y2 - y1) / 2) ** 2 + math.cos(y1) * math.cos(y2) * math.sin((x2 - x1) / 2) ** 2
    return 2 * 6371008.8 * math.asin(math.sqrt(h))


def idle_by_hand(unknown, known, radius):
    """Nearest free vehicle of each trip, by trying every vehicle. Trips are (code, vehicle, began, ended, start, end)."""
    by_vehicle = defaultdict(list)
    for t in known:
        by_vehicle[t[1]].append(t)
    out = {}
    for code, _, began, ended, start, _ in unknown:
        near = []
        for vehicle, trips in by_vehicle.items():
            before = [t for t in trips if t[3] <= began]
            if before and not any(t[2] < ended and t[3] > began for t in trips):
                d = metres(start, max(before, key=lambda t: (t[3], t[0]))[5])
                if d <= radius:
                    near.append((round(d, 6), vehicle))
        out[code] = min(near, default=(None, None))
    return out


def test_idle_vehicles_among_overlapping_trips(spark):
    """Many trips in a small place over hours and years: overlapping, ending together and without any length."""
    rng = random.Random(11)

    def trip(k, vehicle):
        began = rng.choice([rng.randrange(40), rng.randrange(10 ** 6)]) * 1_800_000
        start, end = [(116.3 + rng.randrange(12) / 1000, 40 + rng.randrange(12) / 1000) for _ in range(2)]
        return f"t{k:04}", vehicle, began, began + rng.choice([0, 1, 1, 2, 9]) * 1_800_000, start, end

    known = [trip(k, f"v{rng.randrange(40):02}") for k in range(400)]
    unknown = [trip(1_000 + k, "?") for k in range(200)]
    columns = "orderCode string, vehicle string, began bigint, ended bigint, lng double, lat double, plng double, plat double"
    k, u = (spark.createDataFrame([(*t[:4], *t[4], *t[5]) for t in trips], columns) for trips in (known, unknown))
    found = nearest_idle(u.select("orderCode", "began", "ended", "lng", "lat"), idle_spells(k), 300.0).collect()
    want = idle_by_hand(unknown, known, 300.0)
    assert sum(v is not None for _, v in want.values()) > 50
    assert {r.orderCode: (r.distance_m and round(r.distance_m, 6)) for r in found} == {c: d for c, (d, _) in want.items()}
    assert len(found) == len(want)
