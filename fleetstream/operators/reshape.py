"""Reshape a DataFrame to a target column list: select, reorder, drop and add typed columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import DataType, StructType


def reshape(df: DataFrame, columns: list[str], add: dict[str, DataType] | None = None,
            types: dict[str, DataType] | None = None) -> DataFrame:
    """Exactly ``columns`` in that order. Existing columns are kept (cast when ``types``
    names them); names in ``add`` that are missing are added as typed nulls; any
    other unknown name is an error."""
    add = add or {}
    types = types or {}
    have = set(df.columns)
    unknown = [c for c in columns if c not in have and c not in add]
    if unknown:
        raise ValueError(f"unknown columns: {unknown}")
    out = []
    for c in columns:
        if c in have:
            e = F.col(c)
            out.append((e.cast(types[c]) if c in types else e).alias(c))
        else:
            out.append(F.lit(None).cast(add[c]).alias(c))
    return df.select(*out)


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Match ``schema``: its fields in its order and types; missing nullable fields become nulls."""
    add = {f.name: f.dataType for f in schema.fields if f.name not in df.columns and f.nullable}
    types = {f.name: f.dataType for f in schema.fields}
    return reshape(df, [f.name for f in schema.fields], add=add, types=types)


def keep_in_schema_order(df: DataFrame, columns: list[str]) -> DataFrame:
    """Keep only ``columns``, in the order the schema has them; unknown names are an error."""
    unknown = [c for c in columns if c not in df.columns]
    if unknown:
        raise ValueError(f"unknown columns: {unknown}")
    wanted = set(columns)
    return df.select(*[c for c in df.columns if c in wanted])


def drop_and_add(df: DataFrame, drop: list[str], add: dict[str, DataType]) -> DataFrame:
    """Drop ``drop`` and append the ``add`` columns as typed nulls, after the kept ones."""
    kept = [c for c in df.columns if c not in set(drop)]
    return reshape(df, kept + list(add), add=add)
