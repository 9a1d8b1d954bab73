"""Decoding of message envelopes into flat ping and play rows.

Each payload is parsed once with ``json_tuple`` into a fixed list of text fields: a
JSON string is kept as is, a JSON number as its digits, a missing field or JSON
null as null, and a null, truncated or non-object payload as nulls in every field
(the row stays). The same functions serve batch tables and streams.

``json_tuple`` is used rather than ``from_json`` plus field access because the
optimizer rewrites each field access of a ``from_json`` struct into its own
single-field parse, which parses a payload once per field; a generator is parsed
once, and filters on decoded fields stay above it instead of being pushed into
the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from fleetstream.functions.time import DAY, day_of_ms
from fleetstream.schemas import PING_ADDRESS_FALLBACK, PING_FIELDS, PLAY_FIELDS


def envelope_to_text(df: DataFrame) -> DataFrame:
    """Topic, key and value as text (UTF-8; null stays null), keeping the record timestamp."""
    return df.select(
        F.col("topic").cast("string").alias("topic"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "timestamp",
    )


def on_topic(df: DataFrame, topic: str | None) -> DataFrame:
    """Rows of one topic (all rows when ``topic`` is None)."""
    return df if topic is None else df.where(F.col("topic") == F.lit(topic))


def decode_pings(df: DataFrame, carry: list[str] | tuple = (), zone: str = "UTC",
                 day_pattern: str = DAY, fields: list[str] | None = None) -> DataFrame:
    """Envelope rows -> ping fields as text, ``timestamp`` and ``bdp_day``.

    ``address`` falls back to ``addr``. ``bdp_day`` is the day of ``ctTime`` in
    ``zone`` when ``ctTime`` is an integer above 0, else null. ``carry`` lists
    envelope columns (for example topic, partition, offset) to keep in front.
    ``fields`` limits the decoded fields (``ctTime`` is always decoded, for the day).
    """
    wanted = [f for f in PING_FIELDS if fields is None or f in fields or f == "ctTime"]
    names = wanted + ([PING_ADDRESS_FALLBACK] if "address" in wanted else [])
    raw = [f"__{n}" for n in names]
    parsed = df.select(*carry, F.json_tuple(F.col("value").cast("string"), *names).alias(*raw), "timestamp")
    cols = [F.coalesce(F.col("__address"), F.col(f"__{PING_ADDRESS_FALLBACK}")).alias(n) if n == "address"
            else F.col(f"__{n}").alias(n) for n in wanted]
    decoded = parsed.select(*carry, *cols, "timestamp")
    return decoded.withColumn("bdp_day", day_of_ms("ctTime", zone, day_pattern))


def decode_plays(df: DataFrame, carry: list[str] | tuple = (), zone: str = "UTC",
                 day_pattern: str = DAY) -> DataFrame:
    """Envelope rows -> the 11 play fields as text and ``bdp_day`` (day of ``ct``); timestamp dropped."""
    decoded = df.select(*carry, F.json_tuple(F.col("value").cast("string"), *PLAY_FIELDS).alias(*PLAY_FIELDS))
    return decoded.withColumn("bdp_day", day_of_ms("ct", zone, day_pattern))


def with_coordinates(df: DataFrame, lng: str = "longitude", lat: str = "latitude",
                     lng_out: str = "lng", lat_out: str = "lat") -> DataFrame:
    """Add trimmed double coordinates (non-numbers and non-finite values null)."""
    from fleetstream.functions.geohash import coordinate
    return df.withColumn(lng_out, coordinate(lng)).withColumn(lat_out, coordinate(lat))


def distinct_records(df: DataFrame, keys=("topic", "partition", "offset")) -> DataFrame:
    """One row per record identity; redelivered copies are equal, so any copy may stay."""
    return df.dropDuplicates(list(keys))
