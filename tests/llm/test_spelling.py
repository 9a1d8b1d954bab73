"""Spelling variants against a plain comparison of all words."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from fleetstream.llm import spelling
from tests.llm.cases import documents, odd_documents


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(a == b[:k] + b[k + 1:] for k in range(len(b)))


def plain(counts: dict[str, int]) -> dict[str, tuple]:
    found = {}
    for word, n in counts.items():
        near = sorted((-m, other) for other, m in counts.items() if one_edit(word, other))
        leads = near and -near[0][0] >= 5 * n
        found[word] = (near[0][1] if leads else None, n, len(near), -near[0][0] if leads else None)
    out = {}
    for word, row in found.items():
        root = word
        while found[root][0]:
            root = found[root][0]
        out[word] = (row[0], root, *row[1:])
    return out


def rows(df) -> dict[str, tuple]:
    held = df.collect()
    assert len({r.word for r in held}) == len(held)
    return {r.word: tuple(r)[1:] for r in held}


@pytest.mark.parametrize("index_letters", [spelling.INDEX_LETTERS, 300])
def test_variants_equal_a_plain_comparison(spark, index_letters):
    """Words of two letters of the alphabet are near many others; the small index makes parts meet each other."""
    rng = random.Random(5)
    words = ["".join(rng.choice("ab" if k % 2 else "eéÿz") for _ in range(rng.randint(5, 9))) for k in range(500)]
    counts = Counter({word: rng.choice([4, 5, 6, 30, 160, 900]) for word in words})
    text = [word for word, n in counts.items() for _ in range(n)]
    rng.shuffle(text)
    docs = documents(spark, [" ".join(text[k::7]).replace("a", "A") for k in range(7)])
    kept = {word: n for word, n in counts.items() if len(word) >= 6 and n >= 5}
    assert rows(spelling.spelling_variants(docs, index_letters=index_letters)) == plain(kept)


def test_words_end_at_anything_but_latin_letters(spark):
    docs = documents(spark, ["Straße-Straße straße,STRAßE1straße_straßeñ É", "Écoles ÉCOLES ÉcOles5Écolesж Écoles\u0301"])
    found = rows(spelling.spelling_variants(docs, min_count=1))
    assert {word: row[2] for word, row in found.items()} == {"straße": 5, "straßeñ": 1, "Écoles": 5}


def test_odd_rows(spark):
    docs = odd_documents(spark)
    assert rows(spelling.spelling_variants(docs)) == {}
    assert rows(spelling.spelling_variants(docs.limit(0))) == {}
    long = "ab" * 50_000
    found = rows(spelling.spelling_variants(documents(spark, [f"{long} {long}c"] * 5 + [long] * 20)))
    assert found == {long: (None, long, 25, 1, None), long + "c": (long, long, 5, 1, 25)}
