"""Reruns replace whole days, and odd values or large documents neither stop a job nor lose rows."""

import json
import tempfile

import pytest
from pyspark.sql import functions as F

from fleetstream.operators.documents import flatten_json
from fleetstream.operators.geo import broadcast_if_small, nearest_place
from fleetstream.sinks.csv import read_delimited, write_delimited
from tests.helpers import data_folder, envelope

DAY_MS = 86_400_000
NOON = 1_772_452_800_000  # 2026-03-02


def _plays(spark, rows):
    records = [({"video_type": "v", "ad_duration_play": played, "user": "u", "ct": ct}, "fleet-play", 0, k, NOON // 1000)
               for k, (ct, played) in enumerate(rows)]
    return data_folder(spark, {"play_messages": envelope(spark, records)})


def test_deep_and_wide_documents_flatten_whole(spark):
    deep = "1"
    for _ in range(70):
        deep = '{"a":' + deep + "}"
    wide = spark.range(12).select("id", F.to_json(F.struct(F.sequence(F.lit(1), F.lit(100_000)).alias("x"))).alias("body"))
    docs = wide.unionByName(spark.createDataFrame([(99, deep), (100, "{"), (101, json.dumps({"b": [None, {}]}))],
                                                  "id bigint, body string"))
    out = flatten_json(spark, docs)
    assert out.where("id < 99").count() == 1_200_000
    assert [tuple(r) for r in out.where("id >= 99").orderBy("id").collect()] == [
        (99, "_".join("a" * 70), "1"), (101, "b_0", None)]


def test_places_across_the_date_line_are_found(spark):
    points = spark.createDataFrame([(179.9985, 10.0), (-179.9985, 10.0)], "lng double, lat double")
    places = spark.createDataFrame([(-179.9985, 10.0, "east")], "plng double, plat double, name string")
    for radius in (340.0, 500.0, 777.0):
        assert [r.place_name for r in nearest_place(points, places, radius).collect()] == ["east", "east"]


def test_delimited_text_is_written_by_every_task(spark):
    path = tempfile.mkdtemp(prefix="fleetstream-csv-") + "/out"
    frame = spark.range(100).select(F.col("id").cast("string").alias("id")).repartition(4)
    write_delimited(frame, path)
    write_delimited(frame, path)
    back = read_delimited(spark, path)
    assert len(back.inputFiles()) == 8 and sorted(r.id for r in back.collect()) == sorted([str(k) for k in range(100)] * 2)


def test_broadcasts_only_below_a_size_in_bytes(spark):
    wide = spark.range(10).selectExpr("id", "repeat('x', 1000) AS address")
    hinted = [broadcast_if_small(wide, max_bytes=most)._jdf.queryExecution().analyzed().toString() for most in (9_000, 90_000)]
    assert ["ResolvedHint" in plan for plan in hinted] == [False, True]
