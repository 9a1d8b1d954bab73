"""Column expressions checked against plain-Python brute force on small rows built here."""

import random

from pyspark.sql import functions as F
from fleetstream.functions.geohash import ALPHABET, coordinate, geohash, geohash_steps
from fleetstream.functions.time import SECOND, day_of_ms, format_epoch_ms, parse_instant


def bisect_geohash(lng, lat, length):
    """Textbook geohash by repeated halving; longitude first, midpoint to the upper half."""
    lo = [-180.0, -90.0]
    hi = [180.0, 90.0]
    v = [lng, lat]
    bits = []
    for i in range(5 * length):
        d = i % 2
        mid = (lo[d] + hi[d]) / 2
        if v[d] >= mid:
            bits.append(1)
            lo[d] = mid
        else:
            bits.append(0)
            hi[d] = mid
    return "".join(ALPHABET[int("".join(map(str, bits[i:i + 5])), 2)] for i in range(0, len(bits), 5))


def java_hash(s):
    h = 0
    for unit in s.encode("utf-16-be").hex().__iter__() and [int(s.encode("utf-16-be")[i:i + 2].hex(), 16)
                                                           for i in range(0, len(s.encode("utf-16-be")), 2)]:
        h = (31 * h + unit) & 0xFFFFFFFF
    return h - (1 << 32) if h >= (1 << 31) else h


def test_geohash_known_cells(spark):
    rows = [(116.36289, 40.06615), (116.35978, 40.06385), (0.0, 0.0), (180.0, 90.0), (-180.0, -90.0)]
    df = spark.createDataFrame(rows, "lng double, lat double")
    got = [r[0] for r in df.select(geohash("lng", "lat", 8)).collect()]
    assert got == ["wx4ezvuf", "wx4ezv6s", "s0000000", "zzzzzzzz", "00000000"]


def test_geohash_matches_bisection(spark):
    rnd = random.Random(7)
    pts = [(rnd.uniform(-180, 180), rnd.uniform(-90, 90)) for _ in range(3000)]
    pts += [(round(rnd.uniform(73, 135), 5), round(rnd.uniform(3, 54), 5)) for _ in range(3000)]
    pts += [(-180.0 + 360.0 * k / 64, -90.0 + 180.0 * k / 64) for k in range(64)]
    df = spark.createDataFrame(pts, "lng double, lat double")
    for n in (1, 5, 8, 11, 12):
        got = [r[0] for r in df.select(geohash("lng", "lat", n)).collect()]
        want = [bisect_geohash(x, y, n) for x, y in pts]
        assert got == want, n


def test_geohash_invalid_inputs(spark):
    df = spark.createDataFrame([(" 116.3 ", "40.1"), ("abc", "40"), (None, "1"), ("181", "0"), ("NaN", "1"),
                                ("1", "-90.5")], "x string, y string")
    got = [r[0] for r in df.select(geohash(coordinate("x"), coordinate("y"), 6)).collect()]
    assert got[0] == bisect_geohash(116.3, 40.1, 6)
    assert got[1:] == [None] * 5


def test_shorter_cell_is_prefix(spark):
    rnd = random.Random(11)
    pts = [(rnd.uniform(-180, 180), rnd.uniform(-90, 90)) for _ in range(2000)]
    rows = spark.createDataFrame(pts, "lng double, lat double").select(
        geohash("lng", "lat", 6), geohash("lng", "lat", 9), geohash("lng", "lat", 12)).collect()
    assert all(r[1].startswith(r[0]) and r[2].startswith(r[1]) for r in rows)


def test_geohash_steps(spark):
    df = spark.createDataFrame([("wx4ezvuf", "wx4ezv6s"), ("wx4ezvuf", None), ("WX4EZVUF", "wx4ezvuf"),
                                ("wx4", "wx4ezvuf")], "a string, b string")
    assert [r[0] for r in df.select(geohash_steps("a", "b")).collect()] == [630, None, 0, None]


def test_time_helpers(spark):
    df = spark.createDataFrame([("1573401599999",), ("1573401600000",), ("0",), ("-1",), ("1.5",), (None,),
                                (" 5",)], "ms string")
    got = df.select(day_of_ms("ms"), format_epoch_ms(F.col("ms").try_cast("long"), "yyyyMMddHH",
                                                     "Asia/Shanghai")).collect()
    assert [r[0] for r in got] == ["20191110", "20191110", None, None, None, None, None]
    assert got[0][1] == "2019111023" and got[1][1] == "2019111100"
    p = spark.createDataFrame([("20191001100000",), ("20190230100000",), ("2019100110000",), (None,)], "t string")
    vals = [r[0] for r in p.select(F.date_format(parse_instant("t", SECOND), "yyyy-MM-dd HH:mm:ss")).collect()]
    assert vals[0] == "2019-10-01 10:00:00" and vals[1:] == [None, None, None]


def test_cleansing_helpers(spark):
    from fleetstream.functions.text import (contains_text, format_decimal, is_ipv4, join_list, right_pad,
                                            same_members, split_list, strip_all_space, zero_pad)
    df = spark.createDataFrame([(" a b　c ", "12", "x,, y ,z", 2.345, "10.0.0.255")], "t string, d string, l string, n double, ip string")
    r = df.select(strip_all_space("t"), zero_pad("d", 5), zero_pad(F.lit("123456"), 5), right_pad(F.lit("abcdef"), 3),
                  right_pad(F.lit("ab"), 4), split_list("l"), join_list(split_list("l"), "|"), format_decimal("n", 2),
                  is_ipv4("ip"), is_ipv4(F.lit("256.1.1.1")), contains_text(F.lit("AbC"), "bc", True),
                  contains_text(F.lit("AbC"), "bc"), same_members(split_list("l"), ["z", "x", "y"])).first()
    assert list(r) == ["abc", "00012", "123456", "abcdef", "ab  ", ["x", "y", "z"], "x|y|z", "2.35", True, False,
                       True, False, True]
