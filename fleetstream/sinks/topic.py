"""Topic sink: publish rows as keyed JSON messages.

With broker options the messages go to a topic through Spark's Kafka sink (the
connector jar must be on the classpath). Without them they are written as JSON
message files (key, value, partition) to a folder, the offline stand-in for a
topic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from fleetstream.functions.hashing import route_partition
from fleetstream.functions.time import DEFAULT_TS

MESSAGE_COLUMNS = ["key", "value", "partition"]


def to_messages(df: DataFrame, key: str | Column, partitions: int = 12, timestamp_format: str = DEFAULT_TS,
                zone: str = "UTC") -> DataFrame:
    """Rows -> ``(key, value, partition)``: the key as text, the row as a JSON object
    (null fields left out), and the partition by the 31-multiplier key hash."""
    k = (F.col(key) if isinstance(key, str) else key).cast("string")
    value = F.to_json(F.struct(*[F.col(c) for c in df.columns]),
                      {"timestampFormat": timestamp_format, "timeZone": zone})
    msgs = df.select(k.alias("key"), value.alias("value"))
    return msgs.withColumn("partition", route_partition(F.col("key"), F.col("value"), partitions))


def publish(messages: DataFrame, topic: str | None = None, path: str | None = None,
            kafka_options: dict | None = None) -> None:
    """Write messages to a topic (``kafka_options`` with bootstrap servers) or to JSON files at ``path``."""
    if kafka_options:
        (messages.select("key", "value", "partition").write.format("kafka")
         .options(**kafka_options).option("topic", topic).save())
    elif path:
        messages.write.mode("append").json(path)
    else:
        raise ValueError("give kafka_options or a path")
