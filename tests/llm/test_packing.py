"""Packed sequences against the tokenizer on whole texts and against the best packings of small cases."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from fleetstream.llm.packing import best_fit, fewest, pack, pack_documents
from fleetstream.llm.word_encoder import WordEncoder
from tests.llm.cases import documents, odd_documents, sentence

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def optimum(lengths: list[int], size: int) -> int:
    """The least number of sequences, by trying all."""
    best = len(lengths)

    def place(k: int, left: tuple) -> None:
        nonlocal best
        if len(left) >= best:
            return
        if k == len(lengths):
            best = len(left)
            return
        for room in set(left):
            if room >= lengths[k]:
                i = left.index(room)
                place(k + 1, (*left[:i], room - lengths[k], *left[i + 1:]))
        place(k + 1, (*left, size - lengths[k]))

    place(0, ())
    return best


def test_bound_and_best_fit_enclose_the_optimum():
    rng, met = random.Random(4), 0
    for _ in range(150):
        lengths = sorted((rng.randint(1, rng.choice([10, 30])) for _ in range(rng.randint(1, 9))), reverse=True)
        least = optimum(lengths, 30)
        sequences, offsets, left = best_fit(np.array(lengths), 30)
        assert -(-fewest(np.bincount(lengths, minlength=31)) // 1) - 1e-6 <= least <= len(left)
        assert all(left[s] == 30 - sum(n for n, t in zip(lengths, sequences) if t == s) for s in range(len(left)))
        met += len(left) == least
    assert met >= 140


def test_words_are_encoded_as_in_whole_texts():
    encoder = WordEncoder(TOKENIZER)
    texts = ["it's WORLD's <|ENDOFTEXT|> <|endoftext|>x a<|startoftext|>b", "é ́a Éa×b ÷, İstanbul ΑΣ. x y\x1cz 12a3", "",
             "àb,́ ...?! x.y_z `q` ß (ẞ) \"ﬁ\" 世界。ａＢ — «oui», non", "\x85a\x00b ﻿c\n\n don't; \"Don't.\""]
    wanted = [np.array(encoder.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes() for text in texts]
    assert encoder.encode([text.encode() for text in texts]) == wanted
    assert encoder.encode([text.encode() for text in texts]) == wanted


def check(found: list, docs: list[tuple], size: int) -> int:
    """Every document is there in whole and every sequence without gaps; returns the number of sequences."""
    tokenizer = Tokenizer.from_file(TOKENIZER)
    wanted = Counter()
    for doc_id, text in docs:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        wanted.update((doc_id, k // size, k, len(ids[k:k + size]), zlib.crc32(ids[k:k + size].tobytes()))
                      for k in range(0, len(ids), size))
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in found) == wanted
    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    for held in sequences.values():
        end = 0
        for offset, length in sorted(held):
            assert offset == end
            end += length
        assert end <= size
    return len(sequences)


@pytest.mark.parametrize("share_pieces", [20_000, 40])
def test_documents_are_packed_whole(spark, share_pieces):
    rng = random.Random(6)
    texts = [sentence(rng, rng.choice([1, 5, 20, 60, 90])) for _ in range(400)]
    found = pack_documents(documents(spark, texts), TOKENIZER, tokens=128, share_pieces=share_pieces).collect()
    used = check(found, list(enumerate(texts, 1)), 128)
    assert used <= 1.01 * sum(r.length for r in found) / 128 + 1


def test_shares_hand_over_what_leaves_gaps(spark):
    """Alone, each of 50 shares would leave a sequence half empty."""
    pieces = spark.range(5_000).selectExpr("id as row", "id as doc_id", "0 as piece", "0L as start", "1 + id % 97 as length",
                                           "0L as ids_crc32")
    found = pack(pieces, tokens=1000, share_pieces=100)
    total = sum(1 + k % 97 for k in range(5_000))
    assert found.select("sequence_id").distinct().count() <= -(-total // 1000) + 1
    assert found.count() == 5_000


def test_odd_rows(spark):
    docs = odd_documents(spark)
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    check(pack_documents(docs, TOKENIZER).collect(), rows, 2048)
    assert pack_documents(docs.limit(0), TOKENIZER).collect() == []
