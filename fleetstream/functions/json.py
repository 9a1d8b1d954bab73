"""Typed fields out of JSON text by path, from a declared spec.

The text is parsed once per row into a variant; each field is a typed path
lookup on it (``try_variant_get``), so a malformed document gives nulls instead
of failing, and the field list is data rather than code.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, functions as F


@dataclass(frozen=True)
class JsonField:
    """One output column: JSON ``path`` read as ``type`` into ``alias``.

    ``pattern`` parses text into a timestamp when ``type`` is ``timestamp``;
    values listed in ``null_texts`` (after reading as text) become null.
    """
    path: str
    alias: str
    type: str = "string"
    pattern: str | None = None
    null_texts: tuple = field(default=())


def _field(v: Column, f: JsonField) -> Column:
    if f.type == "timestamp" and f.pattern:
        out = F.try_to_timestamp(F.try_variant_get(v, f.path, "string"), F.lit(f.pattern))
    else:
        out = F.try_variant_get(v, f.path, f.type)
    if f.null_texts:
        out = F.when(~out.cast("string").isin(*f.null_texts), out)
    return out.alias(f.alias)


def extract_json(df: DataFrame, text_col: str, fields: list[JsonField], keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns plus one typed column per spec entry, parsing ``text_col`` once."""
    keep = list(keep if keep is not None else [c for c in df.columns if c != text_col])
    parsed = df.select(*keep, F.try_parse_json(F.col(text_col)).alias("__doc"))
    return parsed.select(*keep, *[_field(F.col("__doc"), f) for f in fields])
