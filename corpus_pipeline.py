"""Pipeline from raw documents to a token file for training.

Each stage takes ``(spark, docs, sf_dir)`` and works on all that the stage before
kept; ``sf_dir`` holds the tables of labels and test passages. All stages but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetstream.llm import decontamination, jobs, mixing, quality, simhash, token_files
from fleetstream.llm.common import materialise
from fleetstream.session import run_folder


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality.keep_good(docs, jobs.table(spark, sf_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one(docs)


def drop_test_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain passages of the benchmark."""
    return decontamination.remove_overlaps(docs, jobs.table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their target weights."""
    return mixing.take_copies(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token file and return where each document stands in it."""
    path = f"{run_folder(spark, 'tokens')}/corpus"
    token_files.write_tokens(docs, jobs.tokenizer_file(), path)
    return token_files.read_tokens(spark, path)


STAGES = [
    ("quality", keep_good),
    ("near duplicates", drop_near_copies),
    ("decontamination", drop_test_passages),
    ("source mix", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again by the next stage."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), f"pipeline/{name.replace(' ', '-')}")
    return docs
