"""Fixed schemas of the message envelope and of the ping and play payloads."""

from __future__ import annotations

from pyspark.sql.types import (BinaryType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

# A message-queue record as a streaming source hands it over.
ENVELOPE = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("timestampType", IntegerType()),
])
ENVELOPE_COLUMNS = [f.name for f in ENVELOPE.fields]

# Ping payload fields, in decoded column order. ``ctTime`` is epoch ms, a JSON number
# on the wire; every field decodes as text.
PING_FIELDS = ["orderCode", "userCode", "vehicleCode", "status", "adcode", "longitude",
               "latitude", "geoHash", "province", "district", "address", "gSignal", "ctTime"]
# Decoded ping columns: the payload fields, the record timestamp and the day partition.
PING_COLUMNS = PING_FIELDS + ["timestamp", "bdp_day"]
# Older devices send the address under this name.
PING_ADDRESS_FALLBACK = "addr"
PING_PAYLOAD = StructType([StructField(f, StringType()) for f in PING_FIELDS + [PING_ADDRESS_FALLBACK]])

# Video-play payload fields; ``ct`` is epoch ms as text.
PLAY_FIELDS = ["video_type", "video_duration", "video_duration_play", "ad_type", "ad_duration",
               "ad_duration_play", "video_produced_area", "video_produced_time", "video_name",
               "user", "ct"]
PLAY_COLUMNS = PLAY_FIELDS + ["bdp_day"]
PLAY_PAYLOAD = StructType([StructField(f, StringType()) for f in PLAY_FIELDS])

# Default topics.
PING_TOPIC = "fleet-locus"
PLAY_TOPIC = "video-play"

# District activity rows (windowed rider counts).
ACTIVITY_COLUMNS = ["adcode", "window_start", "window_end", "bdp_day", "user_count", "total_count"]

# Change-log column image element.
CHANGE_COLUMN = "struct<name:string,value:string,mysql_type:string,is_key:boolean,is_null:boolean>"

# Decoded ping and play rows.
PING_SCHEMA = StructType([StructField(c, TimestampType() if c == "timestamp" else StringType()) for c in PING_COLUMNS])
PLAY_SCHEMA = StructType([StructField(c, StringType()) for c in PLAY_COLUMNS])
# Database change-log entries.
CHANGE_EVENTS = (f"entry_type string, log_file string, log_offset bigint, schema_name string, table_name string, "
                 f"event_type string, rows array<struct<before:array<{CHANGE_COLUMN}>,after:array<{CHANGE_COLUMN}>>>")
