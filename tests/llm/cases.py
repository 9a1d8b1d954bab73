"""Rows made up for the tests of the corpus operators, odd ones included."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score double, id string, seed int"
ODD = [None, "", " \t\n", "word", "Grüße, 世界! 😀", "a b c", "same text here again and again", "same text here again and again",
       "SAME text here again and again", "x " * 30_000, "\u0000 nul and   line"]


def sentence(rng: random.Random, words: int) -> str:
    """Random words, rarely the same twice."""
    return " ".join("".join(rng.choice("bcdfghklmnprst") + rng.choice("aeiou") for _ in range(rng.randint(1, 4)))
                    for _ in range(words))


def documents(spark: SparkSession, texts: list, sources: list | None = None) -> DataFrame:
    """``texts`` numbered from 1, with further columns whose names the operators use themselves."""
    rows = [(k + 1, text, "en", sources[k] if sources else "s", 0, 0.5, "x", 1) for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_documents(spark: SparkSession) -> DataFrame:
    """Null, empty, very long and repeated texts, a repeated row and two rows without an id."""
    docs = documents(spark, ODD, [None, "", "a", "b"] * 2 + ["a", "a", "b"])
    nameless = spark.createDataFrame([(None, "same text here again and again", None, None, None, None, None, None),
                                      (None, None, None, None, None, None, None, None)], SCHEMA)
    return docs.unionByName(docs.where("doc_id = 4")).unionByName(nameless)


def labels(spark: SparkSession, rows: list) -> DataFrame:
    return spark.createDataFrame(rows, "doc_id bigint, quality int, toxic int")
