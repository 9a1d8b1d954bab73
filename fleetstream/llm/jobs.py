"""The corpus operators applied to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fleetstream.llm import (decontamination, exact_dedup, licenses, mixing, packing, page_text, quality, ranked_search,
                             simhash, token_files, toxicity)
from fleetstream.session import run_folder

TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def tokenizer_file(name: str = TOKENIZER) -> str:
    """A tokenizer, by default the byte-level one, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score and offending sentences of every document."""
    return toxicity.toxicity_scores(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"))


def benchmark_overlaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that contain passages of the benchmark, so that they can be left out of training."""
    return decontamination.find_overlaps(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every document."""
    return simhash.near_duplicates(table(spark, sf_dir, "documents"))


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus as a token file and list its documents from there."""
    path = f"{run_folder(spark, 'tokens')}/documents"
    token_files.write_tokens(table(spark, sf_dir, "documents"), tokenizer_file(), path)
    return token_files.read_tokens(spark, path)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document."""
    return quality.quality_scores(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Visible text of every web page."""
    return page_text.page_texts(table(spark, sf_dir, "pages"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How often each document enters a mix of its sources by weight."""
    return mixing.mix_sources(table(spark, sf_dir, "documents"))


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which of equal texts stays, judged against a new digest index."""
    index = "text_digests_" + run_folder(spark, "index").rsplit("/", 1)[-1]
    return exact_dedup.deduplicate(table(spark, sf_dir, "documents"), index)


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License statements found in documents."""
    return licenses.find_licenses(table(spark, sf_dir, "documents"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every document stands in as few training sequences as possible."""
    return packing.pack_documents(table(spark, sf_dir, "documents"), tokenizer_file(WORD_TOKENIZER))


def benchmark_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    return ranked_search.search(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))
