"""Delimited text with a header: trimmed writes that truly append, and trimmed reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StringType, StructField, StructType


# Text written for a null cell, so that nulls and empty strings survive a round trip.
NULL_TEXT = "\\N"


def write_delimited(df: DataFrame, path: str, sep: str = ",", append: bool = True, miss_marker: str = "[]",
                    files: int | None = None, null_text: str = NULL_TEXT) -> None:
    """Write text columns trimmed, ``miss_marker`` cells as empty, with a header in each file.

    Every task writes a file of its own; ``files`` merges them into that many.
    ``append`` adds new files next to the existing ones, so earlier rows stay.
    Nulls are written as ``null_text`` and empty strings as ``""``, which keeps
    them apart on reading.
    """
    cols = [F.when(F.trim(F.col(c)) == miss_marker, F.lit("")).otherwise(F.trim(F.col(c))).alias(c)
            for c in df.columns]
    out = df.select(*cols)
    if files:
        out = out.coalesce(files)
    (out.write.mode("append" if append else "overwrite").option("header", True).option("sep", sep)
     .option("nullValue", null_text).csv(path))


def read_delimited(spark: SparkSession, path: str, columns: list[str] | None = None, sep: str = ",",
                   header: bool = True, miss_marker: str | None = "[]", null_text: str = "") -> DataFrame:
    """Read delimited text as all-text columns, values trimmed, ``miss_marker`` cells as null.

    With ``columns`` the schema is explicit (and headerless files work); without
    it the header names the columns. No type inference pass over the data. Cells
    equal to ``null_text`` (default: empty) read as null.
    """
    reader = (spark.read.option("header", header).option("sep", sep)
              .option("ignoreLeadingWhiteSpace", True).option("ignoreTrailingWhiteSpace", True)
              .option("nullValue", null_text))
    if columns:
        reader = reader.schema(StructType([StructField(c, StringType()) for c in columns]))
    df = reader.csv(path)
    if miss_marker is None:
        return df
    return df.select(*[F.when(F.trim(F.col(c)) != miss_marker, F.trim(F.col(c))).alias(c) for c in df.columns])
