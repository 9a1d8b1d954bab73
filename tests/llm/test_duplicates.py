"""Near and exact duplicates against brute force."""

import hashlib
import random
import re

import numpy as np
import xxhash
from fleetstream.llm import exact_dedup, simhash
from fleetstream.llm.components import smallest_reachable
from fleetstream.session import run_folder
from tests.llm import cases


def plain_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[k:k + 4]).encode(), 42) for k in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def plain_components(links, nodes):
    of = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            of[a] = of[b] = min(of[a], of[b])
    return of


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(5)
    texts = [cases.sentence(rng, 120) for _ in range(60)]
    for base in texts[:12]:
        for _ in range(3):
            words = base.split()
            words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    texts += [None, "", "One two", "one TWO", "a b c d e"]
    got = {r.doc_id: r for r in simhash.near_duplicates(cases.documents(spark, texts)).collect()}
    prints = {k + 1: plain_simhash(t) for k, t in enumerate(texts)}
    assert {k: int(r.fingerprint, 16) for k, r in got.items()} == prints
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    assert {k: r.component_id for k, r in got.items()} == plain_components(links, prints)


def test_trees_lose_no_close_pair(spark):
    """Fingerprints in tight clusters and at random, with leaves small enough that trees grow and chunks split."""
    rng = np.random.default_rng(3)
    prints = rng.integers(0, 1 << 63, 3000, dtype=np.uint64)
    for k in range(1000):
        for bit in rng.choice(64, rng.integers(1, 6), replace=False):
            prints[2000 + k] = prints[k % 400] ^ np.uint64(1 << int(bit)) if k % 3 else prints[2000 + k] ^ np.uint64(1 << int(bit))
    prints = np.unique(prints)
    close = np.argwhere(np.triu(np.bitwise_count(prints[:, None] ^ prints[None]) <= 4, 1))
    frame = spark.createDataFrame([(int(k), int(p)) for k, p in enumerate(prints.view(np.int64))], "id bigint, print bigint")
    got = {r.id: r.component for r in smallest_reachable(simhash.link_fingerprints(frame, shard=500, leaf=8)).collect()}
    want = plain_components([tuple(map(int, x)) for x in close], sorted(set(map(int, close.ravel()))))
    assert got == want and len(want) > 300


def test_one_large_group_is_cut_and_loses_no_close_pair(spark):
    """All fingerprints agree in two blocks, so one group holds them all and fills several chunks."""
    rng = np.random.default_rng(4)
    prints = np.full(3000, 0x5A5A5A5A5A5A5A5A, np.uint64)
    for k in range(3000):
        for bit in rng.integers(22, 64, rng.integers(0, 14)):
            prints[k] ^= np.uint64(1 << int(bit))
    prints = np.unique(prints)
    close = np.argwhere(np.triu(np.bitwise_count(prints[:, None] ^ prints[None]) <= 4, 1))
    assert sum(len(x) for x in simhash.leaves(prints, 1, 64)) > len(prints)
    frame = spark.createDataFrame([(int(k), int(p)) for k, p in enumerate(prints.view(np.int64))], "id bigint, print bigint")
    got = {r.id: r.component for r in smallest_reachable(simhash.link_fingerprints(frame, shard=500, leaf=64)).collect()}
    assert got == plain_components([tuple(map(int, x)) for x in close], sorted(set(map(int, close.ravel()))))


def test_groups_stay_small_in_a_large_corpus():
    """Of 100 million random fingerprints, each is compared with fewer than 10,000 others."""
    compared = sum(100_000_000 / 2 ** mask.bit_count() for mask in simhash.block_pairs(4))
    assert compared < 10_000
    rng = np.random.default_rng(6)
    for _ in range(300):
        flipped = sum(1 << int(b) for b in rng.choice(64, 4, replace=False))
        assert any(not flipped & mask for mask in simhash.block_pairs(4))


def test_components_of_a_long_chain(spark):
    links = [(k, k + 1) for k in range(1, 200)] + [(300, 301), (5, 5)]
    got = {r.id: r.component for r in smallest_reachable(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {k: 1 for k in range(1, 201)} | {300: 300, 301: 300}


def test_index_keeps_earlier_owners(spark):
    texts = ["A b", "a B", None, "", "É", "é", "new"]
    table = "index_" + run_folder(spark, "i")[-12:]
    first = {r.doc_id: r for r in exact_dedup.deduplicate(cases.documents(spark, texts), table).collect()}
    assert {k: (r.keep_id, r.group_size, r.kept) for k, r in first.items()} == {
        1: (2, 2, False), 2: (2, 2, True), 3: (4, 2, False), 4: (4, 2, True), 5: (5, 1, True), 6: (6, 1, True), 7: (7, 1, True)}
    assert first[1].text_sha256 == hashlib.sha256(b"a b").hexdigest()
    more = cases.documents(spark, ["x"] * 9 + ["a b", "fresh"]).where("doc_id > 9")
    second = {r.doc_id: (r.keep_id, r.kept) for r in exact_dedup.deduplicate(more, table).collect()}
    assert second == {10: (2, False), 11: (11, True)}
    assert {r.doc_id: r.keep_id for r in exact_dedup.deduplicate(more, table).collect()} == {10: 2, 11: 11}
    assert spark.table(table).count() == 6
