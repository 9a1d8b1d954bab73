"""Quality scores of documents from a hashed n-gram logistic regression."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from fleetstream.llm.common import LABELLED_ROWS, held_out, labelled_sample
from fleetstream.llm.ftrl import Ftrl, sigmoid
from fleetstream.llm.grams import Tokens, chunks, mix

BITS = 18
EPOCHS = 3
SCALE = 10
#: Coordinate of the bias, and of "the same word again", whatever the word.
BIAS, AGAIN = 0, 1


def features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Coordinates of all unigrams and bigrams, and the text that each belongs to.

    A word repeated at once gives one common coordinate in place of its bigram,
    so loops are recognised in words never seen in training.
    """
    t = Tokens(texts)
    pairs = np.flatnonzero(t.texts[1:] == t.texts[:-1])
    joined = (mix(t.hashes[pairs] * np.uint64(3) + t.hashes[pairs + 1]) >> np.uint64(64 - BITS)).astype(np.int64)
    single = (t.hashes >> np.uint64(64 - BITS)).astype(np.int64)
    joined = np.where(t.repeats()[pairs + 1], AGAIN, np.maximum(joined, 2))
    return np.concatenate([np.maximum(single, 2), joined]), np.concatenate([t.texts, t.texts[pairs]])


def fit(sample: DataFrame, epochs: int = EPOCHS) -> np.ndarray:
    """Weights trained on ``sample`` (``text``, ``label``) in one task; its rows must be bounded."""

    def train(batches):
        rows = []
        for pdf in batches:
            for first, held in chunks(pdf["text"]):
                places, owner = features(held)
                places = places[np.argsort(owner, kind="stable")]
                bounds = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(held)))])
                for i in range(len(held)):
                    at, counts = np.unique(places[bounds[i]:bounds[i + 1]], return_counts=True)
                    rows.append((np.append(at, BIAS).astype(np.int32), scaled(np.append(counts, 0)),
                                 float(pdf["label"].iloc[first + i])))
        model = Ftrl(1 << BITS)
        for _ in range(epochs):
            for at, values, label in rows:
                w = model.weights(at)
                model.update(at, (sigmoid(w @ values) - label) * values, w)
        yield pd.DataFrame({"weights": [model.weights().astype(np.float32).tobytes()]})

    rows = sample.select("text", "label").mapInPandas(train, "weights binary").collect()
    return np.frombuffer(rows[0][0], np.float32) if rows else np.zeros(1 << BITS, np.float32)


def scaled(counts: np.ndarray) -> np.ndarray:
    """Feature values: the shares that n-grams have of a text, times ``SCALE``, and 1 for the bias, which comes last."""
    values = SCALE * counts / max(1, counts.sum())
    values[-1] = 1
    return values.astype(np.float32)


def scorer(weights: np.ndarray):
    """A column function from a text to the probability that it is of good quality.

    A null text scores as an empty one, by the bias alone.
    """

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        out = np.empty(len(texts))
        for first, held in chunks(texts):
            places, owner = features(held)
            dots = np.bincount(owner, weights[places], len(held)) / np.maximum(1, np.bincount(owner, minlength=len(held)))
            out[first:first + len(held)] = sigmoid(SCALE * dots + weights[BIAS])
        return pd.Series(out)

    return score


def quality_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.3,
                   max_rows: int = LABELLED_ROWS) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row, with a model trained on ``labels.quality``.

    Repeated rows and rows without an id each get their row. Without any label
    the model is empty and every score is one half.
    """
    score = scorer(fit(labelled_sample(docs, labels, "quality", max_rows=max_rows)))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, max_rows: int = LABELLED_ROWS) -> DataFrame:
    """``docs`` without the rows that score below ``threshold``."""
    score = scorer(fit(labelled_sample(docs, labels, "quality", max_rows=max_rows)))
    return docs.where(score("text") >= threshold)
