"""Toxicity by multiple-instance learning: labels of documents, scores of sentences.

A document is a bag of sentences. Each sentence has a probability of being toxic,
and the document is toxic unless none of them is (noisy-or). Training sees only
document labels; the gradient reaches a sentence in proportion to its share in
the document's score, so the offending sentences emerge by themselves.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from fleetstream.llm.common import LABELLED_ROWS, held_out, labelled_sample
from fleetstream.llm.ftrl import Ftrl, sigmoid
from fleetstream.llm.grams import Tokens, chunks

BITS = 20
EPOCHS = 3
BIAS = 0
START = -5.0
#: Lengths in bytes of the word beginnings that are features beside whole words; they catch inflected forms.
STEMS = (4, 5, 6, 8)
#: Bytes that end a sentence.
ENDS = np.isin(np.arange(256), list(b".!?\n"))
RESULT = "score double, sentences array<struct<start: bigint, score: double, text: string>>"


def sentences(data: np.ndarray) -> np.ndarray:
    """Byte positions at which the sentences of ``data`` begin."""
    ends = ENDS[data]
    return np.flatnonzero(ends[:-1] & ~ends[1:]) + 1


def features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Coordinates, where those of each sentence begin, where its bytes begin, and each text's first sentence."""
    t = Tokens(texts)
    cuts = np.union1d(sentences(t.data), t.offsets[:-1])
    words = t.kinds == 1
    starts, ends = t.starts[words], t.ends[words]
    hashes, at = [t.hashes[words]], [starts]
    for k in STEMS:
        long = ends - starts > k
        hashes.append(t.between(starts[long], starts[long] + k) + np.uint64(k))
        at.append(starts[long])
    places = np.maximum((np.concatenate(hashes) >> np.uint64(64 - BITS)).astype(np.int64), 1)
    owner = np.searchsorted(cuts, np.concatenate(at), "right") - 1
    order = np.argsort(owner, kind="stable")
    return (places[order], np.searchsorted(owner[order], np.arange(len(cuts) + 1)), cuts,
            np.searchsorted(cuts, t.offsets))


def sentence_logits(places: np.ndarray, bounds: np.ndarray, weights: np.ndarray, bias: float) -> np.ndarray:
    total = np.concatenate([[0.0], np.cumsum(weights, dtype=np.float64)])
    return START + bias + total[bounds[1:]] - total[bounds[:-1]]


def fit(sample: DataFrame, epochs: int = EPOCHS) -> np.ndarray:
    """Weights trained on ``sample`` (``text``, ``label``) in one task; its rows must be bounded."""

    def train(batches):
        bags = []
        for pdf in batches:
            for first, held in chunks(pdf["text"]):
                places, bounds, _, bag = features(held)
                for i in range(len(held)):
                    inside = bounds[bag[i]:bag[i + 1] + 1]
                    at, back = np.unique(places[inside[0]:inside[-1]], return_inverse=True)
                    bags.append((np.append(at, BIAS).astype(np.int32), back.astype(np.int32),
                                 (inside - inside[0]).astype(np.int32), float(pdf["label"].iloc[first + i])))
        model = Ftrl(1 << BITS, alpha=1.0, l1=2.0, l2=0.0)
        for _ in range(epochs):
            for at, back, bounds, label in bags:
                w = model.weights(at)
                p = sigmoid(sentence_logits(back, bounds, w[back], w[-1]))
                none = np.exp(np.log1p(-np.minimum(p, 1 - 1e-9)).sum())
                slope = p if label < 0.5 else -p * none / max(1 - none, 1e-9)
                gradient = np.bincount(back, np.repeat(slope, np.diff(bounds)), len(at))
                gradient[-1] = slope.sum()
                model.update(at, np.clip(gradient, -1, 1), w)
        yield pd.DataFrame({"weights": [model.weights().astype(np.float32).tobytes()]})

    rows = sample.select("text", "label").mapInPandas(train, "weights binary").collect()
    return np.frombuffer(rows[0][0], np.float32) if rows else np.zeros(1 << BITS, np.float32)


def scorer(weights: np.ndarray, flag: float = 0.5, threshold: float = 0.5):
    """A column function from a text to its toxicity and its offending sentences.

    ``score`` is the noisy-or over all sentences; ``sentences`` lists those whose
    own probability is at least ``flag``, with byte position and text. If the score is
    at least ``threshold``, the highest sentences that reach it together are listed
    too. A null or empty text is one empty sentence.
    """

    @F.pandas_udf(RESULT)
    def score(texts: pd.Series) -> pd.DataFrame:
        scores, found = np.empty(len(texts)), []
        for first, held in chunks(texts):
            places, bounds, cuts, bag = features(held)
            p = sigmoid(sentence_logits(places, bounds, weights[places], weights[BIAS]))
            clean = np.add.reduceat(np.log1p(-np.minimum(p, 1 - 1e-12)), bag[:-1])
            scores[first:first + len(held)] = -np.expm1(clean)
            found += [[] for _ in held]
            stops = np.append(cuts[1:], cuts[-1])
            listed = p >= flag
            for i in np.flatnonzero(-np.expm1(clean) >= threshold):
                highest = bag[i] + np.argsort(-p[bag[i]:bag[i + 1]], kind="stable")
                reached = -np.expm1(np.cumsum(np.log1p(-np.minimum(p[highest], 1 - 1e-12))))
                listed[highest[:np.searchsorted(reached, threshold) + 1]] = True
            for s in np.flatnonzero(listed):
                i = np.searchsorted(bag, s, "right") - 1
                base = cuts[bag[i]]
                stop = stops[s] - base if s + 1 < bag[i + 1] else len(held[i])
                found[first + i].append({"start": int(cuts[s] - base), "score": float(p[s]),
                                         "text": held[i][cuts[s] - base:stop].decode("utf-8", "replace").strip()})
        return pd.DataFrame({"score": scores, "sentences": found})

    return score


def toxicity_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.5,
                    max_rows: int = LABELLED_ROWS) -> DataFrame:
    """``doc_id, held_out, score, predicted, sentences`` for every row, trained on ``labels.toxic``.

    Repeated rows and rows without an id each get their row.
    """
    score = scorer(fit(labelled_sample(docs, labels, "toxic", max_rows=max_rows)), threshold=threshold)
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score("text").alias("found"))
            .select("doc_id", "held_out", "found.score",
                    (F.col("found.score") >= threshold).cast("int").alias("predicted"), "found.sentences"))
