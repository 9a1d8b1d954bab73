"""When each trip entered and left every service zone, kept right by a stream while late pings arrive.

Every trip's pings are kept as streaming state, so a micro-batch works only on the trips it brings pings of, however much
is stored. It stores all visits of these trips anew, and readers take each trip's newest ones. Every ``merge_every`` batches
these are merged into a new version, from which readers start. A replayed batch writes the same folders again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetstream.functions.geohash import coordinate
from fleetstream.functions.time import positive_ms
from fleetstream.operators.decode import decode_pings
from fleetstream.operators.geo import zone_lengths, zone_matches
from fleetstream.streaming.jobs import ONE_MINUTE
from fleetstream.streaming.snapshot import MERGE_EVERY, newest_version
from fleetstream.streaming.state import start_with_disk_state

VISITS = "orderCode string, zone_id bigint, entered_ms bigint, left_ms bigint, pings bigint, kind string"
VISIT_COLUMNS = ["orderCode", "zone_id", "kind", "entered_ms", "left_ms", "pings"]
#: A ping by time, with the record that it was read from (broker time, partition, offset), and its zones.
PING = ["ms", "sent", "part", "place", "zones"]


def trip_visits(trips: DataFrame) -> DataFrame:
    """All visits of each trip (``orderCode`` and ``pings``, an array of ``PING`` in any order), and one row without a zone
    even if it has none (any more)."""
    ordered = trips.select("orderCode", F.array_sort("pings").alias("pings"))
    last = F.filter("pings", lambda ping, k: ~ping["ms"].eqNullSafe(F.get("pings", k + 1)["ms"]))
    pings = ordered.select("orderCode", last.alias("pings"))
    zones = F.concat(F.array(F.lit(None).cast("bigint")), F.array_distinct(F.flatten("pings.zones")))
    by_zone = pings.select("orderCode", "pings", F.explode(zones).alias("zone_id"))

    def edges(step: int):
        """Pings in the zone whose neighbour on one side is not."""
        def edge(ping, k):
            beside = F.array_contains(F.get("pings", k + step)["zones"], F.col("zone_id"))
            return F.when(F.array_contains(ping["zones"], F.col("zone_id")) & ~F.coalesce(beside, F.lit(False)),
                          F.struct(k.alias("k"), ping["ms"].alias("ms")))
        return F.array_compact(F.transform("pings", edge))

    runs = by_zone.select("orderCode", "zone_id", F.explode_outer(
        F.arrays_zip(edges(-1).alias("first"), edges(1).alias("last"))).alias("run"))
    return runs.select("orderCode", "zone_id", F.col("run.first.ms").alias("entered_ms"), F.col("run.last.ms").alias("left_ms"),
                       (F.col("run.last.k") - F.col("run.first.k") + 1).cast("bigint").alias("pings"))


def _newest(spark: SparkSession, folder: str, upto: int | None = None) -> DataFrame:
    """The rows that the newest batch of each trip stored, as of batch ``upto`` or of the newest."""
    rows = spark.read.schema(f"{VISITS}, batch bigint").parquet(f"{folder}/batches")
    if upto is not None:
        rows = rows.where(F.col("batch") <= upto)
    version = newest_version(spark, folder, upto)
    if version is not None:
        merged = spark.read.schema(VISITS).parquet(f"{folder}/merged/version={version}")
        rows = rows.where(F.col("batch") > version).unionByName(merged.withColumn("batch", F.lit(version).cast("long")))
    return rows.join(rows.groupBy("orderCode").agg(F.max("batch").alias("batch")), ["orderCode", "batch"]).drop("batch")


def current_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Every visit of a trip to a service zone, by all pings read so far."""
    return _newest(spark, folder).where("zone_id is not null").select(*VISIT_COLUMNS)


def keep_visits(messages: DataFrame, zones: DataFrame, folder: str, checkpoint: str, merge_every: int = MERGE_EVERY,
                trigger: dict | None = None) -> StreamingQuery:
    """Record visits to ``zones`` from a stream of ping messages in ``folder``.

    Pings need an order code, a time and a place. Of several pings of a trip at one time the last sent counts. The state
    grows with the pings of all trips and is kept on disk; one trip's pings must fit into the memory of a task.
    """
    pings = decode_pings(messages, carry=["partition", "offset"], fields=["orderCode", "longitude", "latitude"]).select(
        "orderCode", positive_ms("ctTime").alias("ms"), F.unix_micros("timestamp").alias("sent"),
        F.col("partition").cast("long").alias("part"), F.col("offset").alias("place"),
        coordinate("longitude").alias("lng"), coordinate("latitude").alias("lat"))
    pings = pings.where("orderCode is not null and ms is not null and lng between -180 and 180 and lat between -90 and 90")
    inside = zone_matches(pings, zones, zone_lengths(zones)).select(
        "orderCode", "ms", "sent", "part", "place", F.col("zones.zone_id").alias("zones"))
    trips = inside.groupBy("orderCode").agg(F.collect_set(F.struct(*PING)).alias("pings"))
    kinds = zones.groupBy("zone_id").agg(F.min("kind").alias("kind"))

    def store(batch: DataFrame, number: int) -> None:
        trip_visits(batch).join(kinds, "zone_id", "left").write.mode("overwrite").parquet(f"{folder}/batches/batch={number}")
        if number and number % merge_every == 0:
            _newest(batch.sparkSession, folder, number).write.mode("overwrite").parquet(f"{folder}/merged/version={number}")

    writer = trips.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint).outputMode("update")
    return start_with_disk_state(messages.sparkSession, writer.trigger(**(trigger or ONE_MINUTE)))
