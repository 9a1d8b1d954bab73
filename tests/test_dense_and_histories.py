"""Places that crowd in one spot, the history of changed rows, and viewing sessions."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
import tempfile

from fleetstream.operators.cdc import normalize_changes, row_history
from fleetstream.operators.geo import nearest_place
from fleetstream.schemas import CHANGE_EVENTS

BASE = 1573383600


def metres(a, b):
    (x1, y1), (x2, y2) = [[math.radians(v) for v in p] for p in (a, b)]
    h = math.sin((y2 - y1) / 2) ** 2 + math.cos(y1) * math.cos(y2) * math.sin((x2 - x1) / 2) ** 2
    return 2 * 6371008.8 * math.asin(min(1.0, math.sqrt(h)))


def test_nearest_of_places_that_crowd_in_one_cell(spark):
    """Half of all places lie within some metres of each other, others across longitude 180 and far north."""
    rng = random.Random(2)
    spots = [(116.3, 40.06, 0.00003), (116.3, 40.06, 0.01), (180.0, 10.0, 0.004), (20.0, 85.0, 0.01)]
    places = [(x + rng.uniform(-w, w), y + rng.uniform(-w, w)) for (x, y, w), n in zip(spots, (600, 300, 200, 100))
              for _ in range(n)]
    places = [((x + 180) % 360 - 180, min(y, 90.0)) for x, y in places]
    points = [(x + rng.uniform(-2 * w, 2 * w), y + rng.uniform(-2 * w, 2 * w)) for x, y, w in spots for _ in range(60)]
    points = [((x + 180) % 360 - 180, min(y, 90.0)) for x, y in points] + [(0.0, 0.0), (None, 1.0)]
    at = spark.createDataFrame([(k, *p) for k, p in enumerate(places)], "name int, plng double, plat double")
    asked = spark.createDataFrame([(k, *p) for k, p in enumerate(points)], "id int, lng double, lat double")
    got = {r.id: r.place_distance_m for r in nearest_place(asked, at, 500.0, ["name"]).collect()}
    assert len(got) == len(points)
    for k, point in enumerate(points):
        near = min(metres(point, p) for p in places) if None not in point else math.inf
        assert got[k] is None if near > 500 else abs(got[k] - near) < 1e-3, (point, near, got[k])


def change(position, kind, before, after, file="log.1"):
    def image(values):
        return None if values is None else [{"name": n, "value": v, "mysql_type": "varchar(9)", "is_key": n == "id",
                                             "is_null": v is None} for n, v in values.items()]
    return {"log_file": file, "log_offset": position, "schema_name": "s", "table_name": "t", "entry_type": "ROWDATA",
            "event_type": kind, "rows": [{"before": image(before), "after": image(after)}]}


def test_row_history(spark):
    one, two, other = {"id": "1", "v": "a"}, {"v": None, "id": "1"}, {"id": "1", "v": ""}
    log = [change(1, "INSERT", None, one), change(2, "UPDATE", one, two), change(3, "UPDATE", {"id": "1", "v": None}, one),
           change(1, "UPDATE", other, two, "log.2"), change(2, "DELETE", two, None, "log.2"),
           change(1, "INSERT", None, one, "log.3"), change(2, "INSERT", None, one, "log.3")]
    rows = row_history(normalize_changes(spark.createDataFrame(log, CHANGE_EVENTS), images=True)).collect()
    got = {(r.from_file, r.from_offset): (r.to_file, r.to_offset, r.unbroken) for r in rows}
    assert got == {("log.1", 1): ("log.1", 2, None), ("log.1", 2): ("log.1", 3, True), ("log.1", 3): ("log.2", 1, True),
                   ("log.2", 1): ("log.2", 2, False), ("log.3", 1): ("log.3", 2, True), ("log.3", 2): (None, None, False)}
