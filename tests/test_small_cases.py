"""Small hand-built cases with values worked out by hand."""

import datetime as dt
import json

import pytest
from pyspark.sql import Row

from fleetstream.operators import cdc
from fleetstream.operators.documents import flatten_json
from fleetstream.schemas import CHANGE_EVENTS

PLAY_KEYS = ["video_type", "video_duration", "video_duration_play", "ad_type", "ad_duration", "ad_duration_play",
             "video_produced_area", "video_produced_time", "video_name", "user", "ct"]


def _change(log_offset, event, before, after):
    def cols(v):
        return [Row(name="id", value=v[0], mysql_type="int", is_key=True, is_null=False),
                Row(name="name", value=v[1], mysql_type="varchar", is_key=False, is_null=False),
                Row(name="ct", value=v[2], mysql_type="datetime", is_key=False, is_null=v[2] is None)]
    return Row(entry_type="ROWDATA", log_file="bin.000001", log_offset=log_offset, schema_name="shop",
               table_name="users", event_type=event,
               rows=[Row(before=cols(before) if before else [], after=cols(after) if after else [])])


def test_change_log_latest_and_feed(spark):
    # Made-up change log for the test.
    events = spark.createDataFrame([
        _change(10, "INSERT", None, ("1", "ann", "2020-01-01 00:00:00")),
        _change(20, "UPDATE", ("1", "ann", "2020-01-01 00:00:00"), ("1", "bob", "")),
        _change(30, "INSERT", None, ("2", "cid", None)),
        _change(40, "DELETE", ("2", "cid", None), None),
        _change(40, "DELETE", ("2", "cid", None), None),
        Row(entry_type="TRANSACTIONEND", log_file="bin.000001", log_offset=50, schema_name="shop", table_name="",
            event_type=None, rows=[]),
    ], CHANGE_EVENTS)
    norm = cdc.normalize_changes(events)
    latest = {r.row_key: r for r in cdc.latest_per_key(norm).collect()}
    assert set(latest) == {"shop.users_1", "shop.users_2"}
    assert latest["shop.users_1"].log_opt == "UPDATE"
    assert json.loads(latest["shop.users_1"].datas) == {"id": "1", "name": "bob", "log_opt": "UPDATE",
                                                        "db_table": "shop.users"}
    assert latest["shop.users_2"].log_opt == "DELETE"
    assert json.loads(latest["shop.users_2"].datas) == {"id": "2", "name": "cid", "ct": None, "log_opt": "DELETE",
                                                        "db_table": "shop.users"}
    first = [json.loads(r.datas) for r in norm.where("log_offset = 10").collect()][0]
    assert first["ct"] == 1577836800000
    feed = cdc.upsert_feed(norm).collect()
    assert len(feed) == 3 and {r.tableName for r in feed} == {"shop.users"}
    # Merging the second half into the snapshot of the first equals one pass.
    full = cdc.merge_snapshot(None, norm)
    half = cdc.merge_snapshot(cdc.merge_snapshot(None, norm.where("log_offset < 25")), norm.where("log_offset >= 25"))
    assert sorted(full.collect()) == sorted(half.collect())
    assert [r.id for r in cdc.live_rows(full).collect()] == ["1"]
    again = cdc.merge_snapshot(full, norm.where("log_offset < 35"))
    assert [r.id for r in cdc.live_rows(again).collect()] == ["1"]


def test_key_registry_overrides_key_flags(spark):
    events = spark.createDataFrame([_change(10, "INSERT", None, ("1", "ann", None))], CHANGE_EVENTS)
    reg = spark.createDataFrame([("shop.users", "name, id")], "db_table string, pid string")
    r = cdc.normalize_changes(events, registry=reg).first()
    assert r.id == "1_ann" and r.row_key == "shop.users_1_ann"


def _orders(spark, rows):
    schema = ("orderCode string, userCode string, vehicleCode string, longitude string, latitude string, "
              "adcode string, province string, district string, addr string, status string, ctTime timestamp, "
              "begin_time string, end_time string, distance_km double")
    full = [(o, "u", v, "116.3", "40.0", "910101", "p", "d", "a", "9", dt.datetime(2020, 1, 1), b, e, km)
            for o, v, b, e, km in rows]
    return spark.createDataFrame(full, schema)


def _plays_folder(spark, ad_plays, day_ms):
    recs = []
    for i, ad in enumerate(ad_plays):
        p = dict(zip(PLAY_KEYS, ["tv", "100", "50", "pre", "10", ad, "cn", "1985", f"n{i}", f"u{i}", str(day_ms + i)]))
        recs.append((p, "video-play", 0, i, day_ms / 1000))
    return recs


def test_json_flatten_namings(spark):
    docs = spark.createDataFrame([(1, '{"a":1,"b":{"c":{"d":2}},"e":[3,{"f":4}],"g":null,"h":"x"}'),
                                  (2, '{"a": '), (3, None)], "id long, body string")
    deep = {r.key: r.value for r in flatten_json(spark, docs).collect()}
    assert deep == {"a": "1", "b_c_d": "2", "e_0": "3", "e_1_f": "4", "g": None, "h": "x"}
    parent = {r.key for r in flatten_json(spark, docs, naming="parent").collect()}
    assert parent == {"a", "c_d", "e_0", "e_1_f", "g", "h"}
    top = {r.key: r.value for r in flatten_json(spark, docs, mode="top").collect()}
    assert top["b"] == '{"c":{"d":2}}' and top["a"] == "1" and top["g"] is None and len(top) == 5


def test_reshape_variants(spark):
    from pyspark.sql.types import IntegerType

    from fleetstream.operators.reshape import drop_and_add, keep_in_schema_order, reshape
    df = spark.createDataFrame([(1, "a", 2.0)], "x int, y string, z double")
    assert keep_in_schema_order(df, ["z", "x"]).columns == ["x", "z"]
    out = drop_and_add(df, ["y"], {"w": IntegerType()})
    assert out.columns == ["x", "z", "w"] and out.first().w is None
    assert reshape(df, ["z", "x"]).columns == ["z", "x"]
    with pytest.raises(ValueError):
        reshape(df, ["nope"])


def test_time_helpers_shift_and_ranges(spark):
    from fleetstream.functions.time import elapsed, look_back_days, parse_instant, repattern
    df = spark.createDataFrame([("20180527", "20191001100000", "20191001110210")], "d string, b string, e string")
    r = df.select(repattern("d", "yyyyMMdd", "yyyyMMdd", amount=-2),
                  repattern("d", "yyyyMMdd", "yyyy-MM-dd"),
                  elapsed(parse_instant("e", "yyyyMMddHHmmss"), parse_instant("b", "yyyyMMddHHmmss"), 60),
                  elapsed(parse_instant("e", "yyyyMMddHHmmss"), parse_instant("b", "yyyyMMddHHmmss"), 60,
                          absolute=True)).first()
    assert list(r) == ["20180525", "2018-05-27", -62, 62]
    assert look_back_days("20190527", 2) == ("20190525", "20190528")


def test_nearest_place_with_many_places_on_one_point(spark):
    from fleetstream.operators.geo import nearest_place
    # Made-up places: 300 rows share one point (a default coordinate), one real place is nearer.
    places = [(116.30, 40.00, f"9{i:05d}", f"addr{i}") for i in range(300, 0, -1)]
    places.append((116.3001, 40.0001, "900500", "near"))
    p = spark.createDataFrame(places, "plng double, plat double, adcode string, address string")
    pts = spark.createDataFrame([(1, 116.30, 40.00), (2, 116.3002, 40.0002), (3, 120.0, 30.0), (4, None, 40.0)],
                                "id int, lng double, lat double")
    got = {r.id: (r.g_adcode, r.g_address) for r in nearest_place(pts, p, 500.0, ["adcode", "address"],
                                                                   prefix="g_").collect()}
    assert got == {1: ("900001", "addr1"), 2: ("900500", "near"), 3: (None, None), 4: (None, None)}


def test_catalog_scan_and_filtered_scan(spark):
    import os
    import tempfile

    from fleetstream.sinks.warehouse import ensure_database, save_table
    from fleetstream.sources.tables import read_table, scan_table, scan_table_filtered
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    orders = read_table(spark, data, "trip_orders")
    ensure_database(spark, "scan_case", tempfile.mkdtemp(prefix="fleetstream-scan-"))
    save_table(orders, "scan_case.trip_orders", "overwrite")
    assert scan_table(spark, "scan_case.trip_orders").count() == orders.count()
    got = scan_table(spark, "scan_case.trip_orders", ["orderCode", "upper(status) AS s"])
    assert got.columns == ["orderCode", "s"]
    closed = scan_table_filtered(spark.table("scan_case.trip_orders"), "status = '9'", ["orderCode"])
    assert closed.count() == orders.where("status = '9'").count() and closed.columns == ["orderCode"]
