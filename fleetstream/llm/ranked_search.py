"""Ranked lexical search for many queries at once.

A document's score for a query is a sum over the query's terms, so queries that share terms
share parts of the sum. Sets of terms that stand in several queries are found first; each
document's partial score of a set is then worked out once and used by every query, and every
larger set, that contains it.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from fleetstream.llm.common import materialise

TOP = 20
#: Query texts that one pass over the documents answers.
QUERIES_AT_ONCE = 2_000
#: Partial scores that a task holds at once.
HELD_SCORES = 1 << 21
#: White space in place of ASCII characters other than letters and digits; A-Z in lower case.
TERM_BYTES = bytes(k if k > 127 or chr(k).isalnum() else 32 for k in range(256)).lower()


def terms(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of other non-ASCII characters, A-Z in lower case."""
    return (text or b"").translate(TERM_BYTES).split()


class SharedSets:
    """Queries written as sums of shared term sets.

    Nodes 0 to ``len(term)`` are terms with the times they count in a query. Each round adds nodes that join
    two earlier ones, ``rounds`` has the pairs. Query ``q`` is the sum of ``nodes[starts[q]:starts[q + 1]]``.
    """

    def __init__(self, queries: list[Counter]):
        common = Counter(part for query in queries for part in query.items())
        # Parts in the order of how many queries have them, so that common ones stand side by side.
        leaves = {part: k for k, part in enumerate(sorted(common, key=lambda part: (-common[part], part)))}
        self.term, self.times = np.array(list(leaves), np.int64).reshape(-1, 2).T
        sums = [sorted(leaves[part] for part in query.items()) for query in queries]
        self.rounds, self.size = [], len(leaves)
        while True:
            seen = Counter(pair for nodes in sums for pair in pairwise(nodes))
            joined: dict[tuple[int, int], int] = {}
            for k, nodes in enumerate(sums):
                kept, at = [], 0
                while at < len(nodes):
                    pair = tuple(nodes[at:at + 2])
                    if seen[pair] > 1:
                        kept.append(joined.setdefault(pair, self.size + len(joined)))
                    else:
                        kept.append(nodes[at])
                    at += 1 + (seen[pair] > 1)
                sums[k] = kept
            if not joined:
                break
            self.rounds.append(np.array(list(joined), np.int64).T)
            self.size += len(joined)
        self.nodes = np.array([node for nodes in sums for node in nodes], np.int64)
        self.starts = np.cumsum([0] + [len(nodes) for nodes in sums[:-1]])

    def scores(self, parts: np.ndarray) -> np.ndarray:
        """Scores by query and document, from those by term and document."""
        held = np.empty((self.size, parts.shape[1]), np.int64)
        held[:len(self.term)] = parts[self.term] * self.times[:, None]
        first = len(self.term)
        for left, right in self.rounds:
            held[first:first + len(left)] = held[left] + held[right]
            first += len(left)
        return np.add.reduceat(held[self.nodes], self.starts, axis=0)


def term_counts(docs: DataFrame, known: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """``doc_id, size, terms, counts`` of every document: its number of terms, and how often it holds the ``known``."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found, counts = [], [], []
            for text in batch["text"]:
                words = terms(text.as_py())
                held = Counter(map(known.get, words))
                held.pop(None, None)
                sizes.append(len(words))
                found.append(list(held))
                counts.append(list(held.values()))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(found, pa.list_(pa.int32())),
                 pa.array(counts, pa.list_(pa.int32()))], ["doc_id", "size", "terms", "counts"])

    return (docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
            .mapInArrow(counted, "doc_id bigint, size bigint, terms array<int>, counts array<int>"))


def best(found: pd.DataFrame, top: int) -> pd.DataFrame:
    """The ``top`` rows of each query: highest scores first, then smallest ids, rows without an id last."""
    found = found.sort_values(["query", "score", "doc_id"], ascending=[True, False, True], na_position="last")
    return found[found.groupby("query").cumcount() < top]


def search_texts(docs: DataFrame, texts: list[str], top: int, id_col: str, text_col: str) -> DataFrame:
    """``query, rank, doc_id, score`` of a bounded number of query texts, which ``query`` numbers."""
    queries = [Counter(terms(text.encode())) for text in texts]
    known = {term: k for k, term in enumerate(sorted(set().union(*queries)))}
    asked = [k for k, query in enumerate(queries) if query]
    schema = "query int, doc_id bigint, score bigint"
    if not asked:
        return docs.sparkSession.createDataFrame([], schema).select("query", F.lit(0).alias("rank"), "doc_id", "score")
    plan = SharedSets([Counter({known[term]: n for term, n in queries[k].items()}) for k in asked])
    held = materialise(term_counts(docs, known, id_col, text_col), "term-counts")
    total, words = held.where("size > 0").agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(1))).first()
    # One row for each term of the queries.
    spread = dict(held.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * spread.get(k, 0) + 1))) for k in range(len(known))])
    step = max(1, HELD_SCORES // (plan.size + len(plan.nodes) + len(known)))

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = pd.DataFrame({"query": pd.Series(dtype="int32"), "doc_id": pd.Series(dtype="Int64"),
                              "score": pd.Series(dtype="int64")})
        least = np.ones(len(asked), np.int64)
        for batch in batches:
            batch["doc_id"] = batch["doc_id"].astype("Int64")
            for first in range(0, len(batch), step):
                part = batch.iloc[first:first + step]
                doc = np.repeat(np.arange(len(part)), part["terms"].str.len())
                term, count = (np.concatenate(part[name].to_list()).astype(np.int64) for name in ("terms", "counts"))
                length = 100 - 25 + 25 * part["size"].to_numpy() * total // words
                parts = np.zeros((len(known), len(part)), np.int64)
                parts[term, doc] = weights[term] * (1_000_000_000 * count // (1000 * count + 12 * length[doc]))
                scores = plan.scores(parts)
                query, doc = np.nonzero(scores >= least[:, None])
                new = pd.DataFrame({"query": query.astype("int32"), "doc_id": part["doc_id"].array[doc],
                                    "score": scores[query, doc]})
                found = best(pd.concat([found, new]), top)
                # Later documents need the score of the last one kept, where as many as wanted are.
                last = found.groupby("query")["score"].agg(["size", "min"])
                last = last[last["size"] == top]["min"]
                least[last.index] = last
        yield found.assign(query=np.array(asked, "int32")[found["query"]])

    def ranked(found: DataFrame, *keys) -> DataFrame:
        order = Window.partitionBy("query", *keys).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)

    # Each task passes on its best documents only. Where tasks are many, these are thinned in groups first.
    thinned = ranked(held.mapInPandas(scored, schema), F.pmod(F.xxhash64("doc_id"), F.lit(64)))
    return ranked(thinned.drop("rank")).select("query", "rank", "doc_id", "score")


def search(docs: DataFrame, queries: DataFrame, top: int = TOP, id_col: str = "doc_id", text_col: str = "text",
           query_id: str = "item_id", query_text: str = "text", at_once: int = QUERIES_AT_ONCE) -> DataFrame:
    """The ``top`` documents of every query with a score above 0, by decreasing score and then ascending id.

    Returns ``query_id, rank, doc_id, score``. A term counts more the fewer documents hold it, with every further
    occurrence less, and less in long documents; all sums are whole numbers, so reruns agree.

    Documents and queries with null, empty or term-free texts match nothing. Every row is a document or a query of its
    own, repeated rows and ids too; among equal scores, documents without an id come last. Queries with equal texts are
    answered together, and more than ``at_once`` texts by several passes over the documents.
    """
    asked = queries.select(F.col(query_id).alias("query_id"), F.col(query_text).alias("text"))
    distinct = materialise(asked.select("text").where("text is not null").distinct(), "queries")
    passes = max(1, -(-distinct.count() // at_once))
    out = None
    for k in range(passes):
        texts = [r.text for r in distinct.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == k).collect()]
        found = search_texts(docs, texts, top, id_col, text_col)
        named = docs.sparkSession.createDataFrame(list(enumerate(texts)), "query int, text string").join(asked, "text")
        found = found.join(named, "query").select(F.col("query_id").alias(query_id), "rank", "doc_id", "score")
        out = found if out is None else out.unionByName(found)
    return out
