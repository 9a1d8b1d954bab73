"""Change-data capture: turn database change-log entries into keyed JSON row images.

A log entry holds a list of changed rows, each with a before and an after image
(lists of columns with name, text value, database type, key flag and null flag).
Everything here is column expressions and higher-order functions on those
lists; the only shuffles are the de-duplication of re-read entries and the
per-key aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from fleetstream.functions.time import parse_instant

ROW_EVENTS = ["INSERT", "UPDATE", "DELETE"]
UPSERT_EVENTS = ["INSERT", "UPDATE"]
POSITION = ["log_file", "log_offset", "row_index"]
DATETIME_PATTERN = "yyyy-MM-dd HH:mm:ss"
NORMALIZED = ["row_key", "db_table", "log_opt", "id", "log_file", "log_offset", "row_index", "datas"]


def row_entries(events: DataFrame, table_regex: str | None = None) -> DataFrame:
    """Row-change entries (INSERT, UPDATE, DELETE), each log position once, optionally of matching tables.

    Transaction markers and DDL entries are dropped here.
    """
    e = events.where((F.col("entry_type") == "ROWDATA") & F.col("event_type").isin(*ROW_EVENTS))
    if table_regex:
        e = e.where(F.concat_ws(".", "schema_name", "table_name").rlike(table_regex))
    return e.dropDuplicates(["log_file", "log_offset"])


def _json_value(c: Column, zone: str) -> Column:
    """A column image element as a variant: null, epoch ms for datetimes, else the text."""
    is_dt = F.lower(c.getField("mysql_type")).startswith("datetime")
    ms = F.unix_millis(parse_instant(c.getField("value"), DATETIME_PATTERN, zone))
    return (F.when(F.coalesce(c.getField("is_null"), F.lit(False)), F.lit(None).cast("variant"))
            .when(is_dt, ms.cast("variant"))
            .otherwise(c.getField("value").cast("variant")))


def normalize_changes(events: DataFrame, table_regex: str | None = None, registry: DataFrame | None = None,
                      zone: str = "UTC", images: bool = False) -> DataFrame:
    """One row per changed row: ``row_key, db_table, log_opt, id, log_file, log_offset, row_index, datas``.

    The image is the after image for inserts and updates and the before image for
    deletes. ``id`` joins the key columns' values with ``_`` in image order; key
    columns are those flagged as keys, or, for tables in ``registry``
    (``db_table, pid``), the comma-separated columns named by ``pid``. Rows without
    a key column are set aside (dropped). ``datas`` is a JSON object of the image:
    null columns are JSON null, datetimes are epoch ms (omitted when empty), other
    values are strings; it also carries ``log_opt``, ``db_table`` and ``id``. With
    ``images``, digests of both images follow as ``before`` and ``after``.
    """
    e = row_entries(events, table_regex).withColumn(
        "db_table", F.concat_ws(".", "schema_name", "table_name"))
    if registry is not None:
        keys = registry.select("db_table", F.transform(F.split("pid", ","), lambda x: F.trim(x)).alias("key_names"))
        from fleetstream.operators.geo import broadcast_if_small
        e = e.join(broadcast_if_small(keys), "db_table", "left")
    else:
        e = e.withColumn("key_names", F.lit(None).cast("array<string>"))
    rows = e.select("db_table", F.col("event_type").alias("log_opt"), "log_file", "log_offset", "key_names",
                    F.posexplode("rows").alias("row_index", "r"))
    image = F.when(F.col("log_opt") == "DELETE", F.col("r.before")).otherwise(F.col("r.after"))
    rows = rows.withColumn("image", image)

    def is_key(c):
        return F.when(F.col("key_names").isNull(), F.coalesce(c.getField("is_key"), F.lit(False))) \
            .otherwise(F.array_contains(F.col("key_names"), c.getField("name")))

    key_cols = F.filter("image", is_key)
    rows = rows.withColumn("id", F.when(F.size(key_cols) > 0,
                                        F.array_join(F.transform(key_cols, lambda c: F.coalesce(
                                            c.getField("value"), F.lit(""))), "_")))
    rows = rows.where(F.col("id").isNotNull())

    meta = ["log_opt", "db_table", "id"]
    kept = F.filter("image", lambda c: ~c.getField("name").isin(*meta) & ~(
        ~F.coalesce(c.getField("is_null"), F.lit(False))
        & F.lower(c.getField("mysql_type")).startswith("datetime")
        & (F.coalesce(c.getField("value"), F.lit("")) == "")))
    entries = F.concat(
        F.transform(kept, lambda c: F.struct(c.getField("name").alias("key"), _json_value(c, zone).alias("value"))),
        F.array(*[F.struct(F.lit(m).alias("key"), F.col(m).cast("variant").alias("value")) for m in meta]))
    out = rows.select(
        F.concat(F.col("db_table"), F.lit("_"), F.col("id")).alias("row_key"), "db_table", "log_opt", "id",
        "log_file", "log_offset", F.col("row_index").cast("int").alias("row_index"),
        F.to_json(F.map_from_entries(entries)).alias("datas"),
        *([_image_digest("r.before").alias("before"), _image_digest("r.after").alias("after")] if images else []))
    return out


def _image_digest(image: str) -> Column:
    """Digest of a row image: equal for the same columns and values in any order; null for no image."""
    def cell(c):
        null = F.coalesce(c.getField("is_null"), F.lit(False))
        return F.struct(c.getField("name").alias("name"), null.alias("none"), F.when(~null, c.getField("value")).alias("value"))
    return F.sha2(F.to_json(F.array_sort(F.transform(image, cell))), 256)


def upsert_feed(normalized: DataFrame) -> DataFrame:
    """Inserts and updates only, every version kept, as ``(tableName, id, position, datas)``."""
    return normalized.where(F.col("log_opt").isin(*UPSERT_EVENTS)).select(
        F.col("db_table").alias("tableName"), "id", "log_file", "log_offset", "row_index", "datas")


def row_history(changes: DataFrame) -> DataFrame:
    """Every version of every source row with the part of the log over which it held.

    ``changes`` are normalized changes with ``images``. ``to_*`` is the position of the
    next change of the same row, null while the version still holds. ``unbroken`` tells
    whether the change fits the one before it: an insert follows a delete, and an
    update's before image equals what the previous change left; null for a row's first change.

    Neighbours are sought within each log file first, then among the first and last
    changes of the files, so a row that changes constantly fills no single task.
    """
    row = ["db_table", "id"]
    here = F.struct(*POSITION, "log_opt", "after")
    inside = Window.partitionBy(*row, "log_file").orderBy("log_offset", "row_index")
    near = changes.withColumn("prev", F.lag(here).over(inside)).withColumn("next", F.lead(here).over(inside))
    edge = F.col("prev").isNull() | F.col("next").isNull()
    across = Window.partitionBy(*row, F.when(~edge, F.col("log_file"))).orderBy(*POSITION)
    near = (near.withColumn("prev_edge", F.lag(here).over(across)).withColumn("next_edge", F.lead(here).over(across))
            .withColumn("prev", F.coalesce("prev", "prev_edge")).withColumn("next", F.coalesce("next", "next_edge")))
    deleted = F.col("prev.log_opt") == "DELETE"
    fits = F.when(F.col("log_opt") == "INSERT", deleted).otherwise(
        ~deleted & F.coalesce(F.col("prev.after") == F.col("before"), F.lit(False)))
    return near.where(F.col("log_opt").isin(*UPSERT_EVENTS)).select(
        *row, *[F.col(c).alias(f"from_{short}") for c, short in zip(POSITION, ("file", "offset", "index"))],
        *[F.col(f"next.{c}").alias(f"to_{short}") for c, short in zip(POSITION, ("file", "offset", "index"))],
        "datas", F.when(F.col("prev").isNotNull(), fits).alias("unbroken"))


def latest_per_key(normalized: DataFrame) -> DataFrame:
    """The last change per ``row_key`` by log position; a final delete stays as a row.

    A max over a struct led by the position: partial aggregation keeps one
    candidate per key per task, so a key updated constantly is not a hot spot.
    """
    rest = [c for c in NORMALIZED if c not in POSITION and c != "row_key"]
    best = F.max(F.struct(*POSITION, *rest)).alias("b")
    return normalized.groupBy("row_key").agg(best).select(
        "row_key", *[F.col(f"b.{c}").alias(c) for c in NORMALIZED if c != "row_key"])


def merge_snapshot(snapshot: DataFrame | None, changes: DataFrame) -> DataFrame:
    """Merge normalized changes into a stored snapshot: the last change of every key, deletes too.

    Rows keep their log position and deletes stay as rows, so merging a later part of
    the log into the snapshot of an earlier part equals one pass over the whole log,
    also when the later part repeats old entries. ``live_rows`` gives the current rows.
    """
    return latest_per_key(changes if snapshot is None else snapshot.unionByName(changes))


def live_rows(snapshot: DataFrame) -> DataFrame:
    """Current source rows of a snapshot: ``db_table, id, datas`` of keys whose last change is not a delete."""
    return snapshot.where(F.col("log_opt") != "DELETE").select("db_table", "id", "datas")


def key_registry(registry: DataFrame) -> DataFrame:
    """``db_table -> pid`` from a control table: blank or null fields skipped, pid trimmed,
    the lexically smallest pid kept when a table repeats."""
    def filled(c):
        return F.col(c).isNotNull() & (F.length(F.trim(F.col(c))) > 0)
    r = registry.where(filled("db_mysql") & filled("table_mysql") & filled("pid"))
    return (r.select(F.concat_ws(".", "db_mysql", "table_mysql").alias("db_table"), F.trim("pid").alias("pid"))
            .groupBy("db_table").agg(F.min("pid").alias("pid")))


def volume_report(events: DataFrame) -> DataFrame:
    """Entries and changed rows per (schema, table, event type) over row-data entries, DDL included."""
    e = events.where(F.col("entry_type") == "ROWDATA").dropDuplicates(["log_file", "log_offset"])
    return (e.groupBy("schema_name", "table_name", "event_type")
            .agg(F.count(F.lit(1)).alias("entries"),
                 F.sum(F.coalesce(F.size("rows"), F.lit(0))).cast("long").alias("row_count")))
