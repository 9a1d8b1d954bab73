"""Held-out accuracy of the classifiers and the source mix against its targets."""

import os

import numpy as np
from fleetstream.llm import mixing, quality, toxicity
from fleetstream.session import run_folder
from pyspark.sql import functions as F
from tests.llm import cases


def _tables(spark, size):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], size)
    return (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))


def _held_out(scores, labels, label):
    rows = scores.where("held_out").join(labels, "doc_id").select("score", "predicted", F.col(label).alias("label")).collect()
    return sum(r.predicted == r.label for r in rows) / len(rows), rows


def test_classifiers_on_held_out_documents(spark):
    docs, labels = _tables(spark, "sf0.1")
    accuracy, _ = _held_out(quality.quality_scores(docs, labels), labels, "quality")
    assert accuracy > 0.95
    accuracy, rows = _held_out(toxicity.toxicity_scores(docs, labels), labels, "toxic")
    assert accuracy > 0.96
    assert sum(r.predicted for r in rows if r.label) > 0.8 * sum(r.label for r in rows)


def test_offending_sentences_are_located(spark):
    # Insults made up for the test.
    texts = [f"Fine words number {k}. " + ("You blockhead go away. " if k % 3 == 0 else "") + "More fine words." for k in range(300)]
    labels = cases.labels(spark, [(k + 1, 1, int(k % 3 == 0)) for k in range(300)])
    got = toxicity.toxicity_scores(cases.documents(spark, texts), labels).where("held_out").collect()
    for row in got:
        assert row.predicted == int((row.doc_id - 1) % 3 == 0)
        assert [s.text for s in row.sentences] == ["You blockhead go away."] * row.predicted


def test_targets_share_all_words_by_weight(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 100), ("d", 0), (None, 30)], "source string, source_size bigint")
    got = {r.source: round(r.target, 6) for r in mixing.source_targets(sizes).collect()}
    # Order a b c d null, weights 5 2 1 5 2: a takes 30 and null at most 90; 210 left for b, c and null as 2 : 1 : 2.
    assert got == {"a": 30, "b": 84, "c": 42, "d": 0, None: 84}


def test_mix_meets_targets_and_repeats(spark):
    docs, _ = _tables(spark, "sf0.1")
    mix = mixing.mix_sources(docs)
    path = run_folder(spark, "test-mix")
    mix.write.parquet(path)
    mix = spark.read.parquet(path)
    assert mix.where("taken > 3 * size or taken <> size * copies").count() == 0
    for row in mix.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect():
        assert abs(row.taken - row.target) < 0.05 * row.target
    again = mixing.mix_sources(docs.repartition(7)).select("doc_id", "taken")
    assert again.exceptAll(mix.select("doc_id", "taken")).count() == 0


def test_balance_meets_two_sets_of_constraints(spark):
    cells = spark.createDataFrame([("a", "x", 100), ("a", "y", 50), ("b", "x", 30), ("b", "y", 80)],
                                  "source string, lang string, tokens bigint")
    sources = spark.createDataFrame([("a", 100.0), ("b", 160.0)], "source string, target double")
    langs = spark.createDataFrame([("x", 120.0), ("y", 140.0)], "lang string, target double")
    out = mixing.balance(cells, {"source": sources, "lang": langs}).withColumn("taken", F.col("tokens") * F.exp("tilt"))
    for column, table in (("source", sources), ("lang", langs)):
        for row in out.groupBy(column).agg(F.sum("taken").alias("taken")).join(table, column).collect():
            assert abs(row.taken - row.target) < 1e-3


def test_sentences_that_are_toxic_only_together_are_listed(spark):
    weights = np.zeros(1 << toxicity.BITS, np.float32)
    weights[toxicity.BIAS] = -toxicity.START - 0.4  # about 0.4 for a sentence without known words
    docs = cases.documents(spark, ["One here. Two here. Three here.", "One here."])
    rows = docs.select(toxicity.scorer(weights)("text").alias("found"), "doc_id").orderBy("doc_id").collect()
    assert [[s.text for s in r.found.sentences] for r in rows] == [["One here.", "Two here."], []]
