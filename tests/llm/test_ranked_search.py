"""Ranked search against a plain computation of every score."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from fleetstream.llm.ranked_search import SharedSets, search
from tests.llm.cases import documents, odd_documents


def words(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def plain(docs: list[tuple], queries: list[tuple], top: int) -> Counter:
    held = [(doc_id, Counter(words(text))) for doc_id, text in docs]
    total = sum(bool(counts) for _, counts in held)
    length = sum(counts.total() for _, counts in held)
    spread = Counter(term for _, counts in held for term in counts)
    out = []
    for query_id, text in queries:
        scores = []
        for doc_id, counts in held:
            m = 75 + 25 * counts.total() * total // max(1, length)
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * spread[term] + 1)))
                        * (10 ** 9 * counts[term] // (1000 * counts[term] + 12 * m)) for term in words(text) if counts[term])
            if score > 0:
                scores.append((-score, doc_id is None, doc_id or 0))
        out += [(query_id, rank, None if none else doc_id, -score)
                for rank, (score, none, doc_id) in enumerate(sorted(scores)[:top], 1)]
    return Counter(out)


def test_shared_sets_add_up_to_the_queries():
    rng = random.Random(1)
    queries = [Counter(rng.choices(range(12), k=rng.randint(1, 15))) for _ in range(60)]
    plan = SharedSets(queries)
    assert plan.rounds
    unit = [[int(a == b) for b in range(12)] for a in range(12)]
    import numpy as np
    assert plan.scores(np.array(unit)).tolist() == [[query[k] for k in range(12)] for query in queries]


@pytest.mark.parametrize("at_once", [2_000, 7])
def test_search_equals_plain_scores(spark, at_once):
    rng = random.Random(2)
    vocabulary = [f"{a}{b}" for a in ("Ab", "c9", "ñ", "é世") for b in "abcdefgh"]

    def text(most):
        return "".join(rng.choice(vocabulary[:rng.choice([4, 32])]) + rng.choice(" ,\n-_") for _ in range(rng.randint(0, most)))

    docs = [(k, text(60)) for k in range(300)]
    docs += [(k + 300, docs[7][1]) for k in range(30)]
    queries = [(k, text(12)) for k in range(40)] + [(40, None), (41, ""), (42, "unknown words")]
    queries.append((43, queries[3][1]))
    found = search(documents(spark, [t for _, t in docs]), spark.createDataFrame(queries, "item_id int, text string"),
                   at_once=at_once)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert Counter(map(tuple, found.collect())) == plain([(k + 1, t) for k, t in docs], queries, 20)


def test_odd_rows(spark):
    docs = odd_documents(spark)
    queries = [(1, "same text again"), (None, "word x"), (1, "same text again"), (2, "GRÜßE grüße")]
    asked = spark.createDataFrame(queries, "item_id int, text string")
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    assert Counter(map(tuple, search(docs, asked).collect())) == plain(rows, queries, 20)
    assert search(docs.limit(0), asked).collect() == []
    assert search(docs, asked.limit(0)).collect() == []
    assert search(docs, asked.where("item_id = 7")).collect() == []
