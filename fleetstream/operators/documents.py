"""Flatten JSON documents of unknown shape into ``(id, key, value)`` rows.

Each document is parsed once into a variant. One level of all documents is
expanded at a time, as long as objects or arrays are left, and every level is
checkpointed, so neither depth nor the number of leaves is limited. ``value`` is
a scalar's JSON text (strings without quotes), null for JSON null; unparsable
documents, empty objects and empty arrays give no rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from fleetstream.session import checkpoint_root

# Key naming: the full path joined by '_' (array elements by 0-based index), the
# nearest parent and the leaf (array elements keep their array's name), or the leaf only.
NAMINGS = ("path", "parent", "leaf")

_ROOT_SQL = """
SELECT id, CAST(NULL AS STRING) AS path, CAST(NULL AS STRING) AS name, CAST(NULL AS STRING) AS pkey, doc AS v, TRUE AS inner
FROM (SELECT id, try_parse_json(body) AS doc FROM {docs}) WHERE doc IS NOT NULL
"""
_LEVEL_SQL = """
SELECT id, path, name, pkey, v, schema_of_variant(v) LIKE 'OBJECT%' OR schema_of_variant(v) LIKE 'ARRAY%' AS inner
FROM (SELECT w.id, coalesce(w.path || '_', '') || coalesce(e.key, CAST(e.pos AS STRING)) AS path,
             coalesce(e.key, coalesce(w.name || '_', '') || e.pos) AS name,
             coalesce(w.name || '_', '') || coalesce(e.key, CAST(e.pos AS STRING)) AS pkey, e.value AS v
      FROM {nodes} w, LATERAL variant_explode(w.v) AS e)
"""


def _scalar_text(v: str) -> str:
    return f"CASE WHEN is_variant_null({v}) THEN NULL ELSE CAST({v} AS STRING) END"


def flatten_json(spark: SparkSession, docs: DataFrame, mode: str = "deep", naming: str = "path") -> DataFrame:
    """``docs`` has ``id`` and ``body`` (JSON text). Mode ``deep``: one row per leaf.
    Mode ``top``: one row per top-level field, objects and arrays as their JSON text."""
    if mode not in ("deep", "top"):
        raise ValueError("mode must be deep or top")
    if naming not in NAMINGS:
        raise ValueError(f"naming must be one of {NAMINGS}")
    key = {"path": "path", "leaf": "name", "parent": "pkey"}[naming]
    level = spark.sql(_LEVEL_SQL, nodes=spark.sql(_ROOT_SQL, docs=docs))
    if mode == "top":
        return level.selectExpr("id", f"{key} AS key", f"CASE WHEN inner THEN to_json(v) ELSE {_scalar_text('v')} END AS value")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    levels = []
    while True:
        level = level.checkpoint()
        levels.append(level.where("NOT inner"))
        nodes = level.where("inner")
        if nodes.isEmpty():
            break
        level = spark.sql(_LEVEL_SQL, nodes=nodes)
    return reduce(DataFrame.unionByName, levels).selectExpr("id", f"{key} AS key", f"{_scalar_text('v')} AS value")
