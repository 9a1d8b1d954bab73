"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A fingerprint is cut into six blocks. Two fingerprints that differ in at most 4 bits
agree in at least two whole blocks, so they meet in one of 15 groupings, each by the
value of one pair of blocks (about 21 bits). Groups stay small as a corpus grows: at
100 million fingerprints each is compared with some 700 others. A group that is large
all the same, because many texts are alike, is cut by a vantage-point tree: balls round
chosen fingerprints deal its members out to leaves, and a member just outside a ball
joins the ball's leaves too, so every close pair meets in a leaf.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, pairwise

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from fleetstream.llm.common import broadcast_if_small, materialise
from fleetstream.llm.components import smallest_reachable

SHINGLE = 4
BITS = 4
#: Fingerprints that one task compares, on average.
SHARD = 20_000
#: Members above which a group is cut by a tree.
LEAF = 512


def simhash(text: str | None, words: int = SHINGLE) -> int:
    """Fingerprint of one text; 0 if it has no word."""
    found = (text or "").encode("utf-8", "replace").lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(words, len(found)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts.tolist(), ends[last:].tolist())], "<u8")
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[k:k + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, words: int = SHINGLE) -> Column:
    """Fingerprints of a text column as signed 64-bit integers."""

    @F.pandas_udf("bigint")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, words) for t in texts], np.uint64).view(np.int64))

    return of(text)


def block_pairs(bits: int) -> list[int]:
    """Masks of two blocks each; fingerprints that differ in ``bits`` or fewer bits agree under one of them."""
    edges = [64 * k // (bits + 2) for k in range(bits + 3)]
    return [a | b for a, b in combinations([(1 << high) - (1 << low) for low, high in pairwise(edges)], 2)]


def leaves(prints: np.ndarray, radius: int, leaf: int = LEAF) -> Iterator[np.ndarray]:
    """Positions in each leaf of a vantage-point tree; two fingerprints within ``radius`` bits share a leaf.

    A node is cut by the ball that leaves the fewest pairs to compare, until it holds
    at most ``leaf`` members or no ball saves a tenth of them.
    """
    rng = np.random.default_rng(0)
    edges = np.arange(64)
    nodes = [np.arange(len(prints))]
    while nodes:
        own = nodes.pop()
        fewest, cut = 0.9 * len(own) ** 2, None
        for point in rng.choice(prints[own], 12) if len(own) > leaf else ():
            within = np.cumsum(np.bincount(np.bitwise_count(prints[own] ^ point), minlength=65 + radius))
            pairs = within[edges + radius] ** 2 + (len(own) - within[edges]) ** 2
            if pairs.min() < fewest:
                fewest, cut = pairs.min(), (point, pairs.argmin())
        if cut is None:
            yield own
            continue
        far = np.bitwise_count(prints[own] ^ cut[0])
        nodes += [own[far <= cut[1] + radius], own[far > cut[1]]]


def with_partner(prints: np.ndarray, ends: np.ndarray, bits: int) -> np.ndarray:
    """Which fingerprints have a close one in their run; ``ends`` holds the end of each one's run."""
    close, at, step = np.zeros(len(prints), bool), np.arange(len(prints)), 1
    while len(at := at[at + step < ends[at]]):
        hit = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= bits]
        close[hit] = close[hit + step] = True
        step += 1
    return close


def close_links(prints: np.ndarray, ids: np.ndarray, bits: int) -> tuple[list, list]:
    """Links that join all fingerprints of a leaf which chains of close pairs connect; one per member, not per pair."""
    close = np.zeros(len(prints), bool)
    for i in range(0, len(prints), 256):
        rows, found = np.nonzero(np.bitwise_count(prints[i:i + 256, None] ^ prints[None, i:]) <= bits)
        apart = rows != found
        close[i + rows[apart]] = close[i + found[apart]] = True
    left, one, other = np.flatnonzero(close), [], []
    while len(left):
        first, queue, left = left[0], [left[0]], left[1:]
        while queue:
            near = np.bitwise_count(prints[left] ^ prints[queue.pop()]) <= bits
            queue.extend(left[near])
            one.extend(ids[left[near]])
            left = left[~near]
            other.extend([ids[first]] * (len(one) - len(other)))
    return one, other


def group_links(prints: np.ndarray, ids: np.ndarray, mask: int, bits: int, leaf: int = LEAF) -> tuple[list, list]:
    """``close_links`` of every group of fingerprints that agree under ``mask``."""
    keys = prints & np.uint64(mask)
    order = np.argsort(keys, kind="stable")
    prints, ids, keys = prints[order], ids[order], keys[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    sizes = np.diff(np.append(starts, len(keys)))
    ends = np.repeat(np.where(sizes > leaf, 0, starts + sizes), sizes)
    left = np.flatnonzero(with_partner(prints, ends, bits))
    groups = np.split(left, np.flatnonzero(keys[left[1:]] != keys[left[:-1]]) + 1) if len(left) else []
    for start, size in zip(starts[sizes > leaf], sizes[sizes > leaf]):
        groups.extend(start + members for members in leaves(prints[start:start + size], bits, leaf))
    one, other = [], []
    for members in groups:
        a, b = close_links(prints[members], ids[members], bits)
        one += a
        other += b
    return one, other


def link_fingerprints(prints: DataFrame, bits: int = BITS, shard: int = SHARD, leaf: int = LEAF) -> DataFrame:
    """Links ``a, b`` between the ids of distinct fingerprints (``id, print``) at ``bits`` or fewer bits.

    Every pair within reach is joined by a chain of links. For each pair of blocks the
    groups are dealt to shards of about ``shard`` fingerprints. A shard that a large
    group makes much larger is cut into chunks, and each pair of chunks is a task of its own.
    """
    masks = block_pairs(bits)
    shards = prints.count() // shard + 1

    def link(pdf: pd.DataFrame) -> pd.DataFrame:
        a, b = group_links(pdf["print"].to_numpy(np.int64).view(np.uint64), pdf["id"].to_numpy(np.int64),
                           masks[pdf["shard"].iloc[0] % len(masks)], bits, leaf)
        return pd.DataFrame({"a": np.array(a, np.int64), "b": np.array(b, np.int64)})

    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    places = F.array(*[F.pmod(F.xxhash64(F.col("print").bitwiseAND(F.lit(m).cast("bigint"))), F.lit(shards)) * len(masks) + k
                       for k, m in enumerate(signed)])
    dealt = prints.select("id", "print", F.explode(places).alias("shard"))
    chunks = (dealt.groupBy("shard").agg(F.ceil(F.count("*") / (2 * shard)).cast("int").alias("chunks"))
              .where("chunks > 1"))
    own = F.pmod(F.xxhash64("print"), F.col("chunks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("chunks") - 1), lambda k: k != own)
    pairs = F.when(F.col("chunks").isNull(), F.array(F.lit(""))).otherwise(
        F.transform(others, lambda k: F.concat_ws("-", F.least(k, own), F.greatest(k, own))))
    return (dealt.join(broadcast_if_small(materialise(chunks, "large-shards")), "shard", "left")
            .select("shard", "id", "print", F.explode(pairs).alias("part"))
            .groupBy("shard", "part").applyInPandas(link, "a bigint, b bigint"))


def near_duplicates(docs: DataFrame, words: int = SHINGLE, bits: int = BITS, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every row.

    Texts link whose fingerprints differ in at most ``bits`` bits; a component is all
    that chains of links reach, named by its smallest id. A text without words has
    fingerprint zero and links like any other. Rows without an id get a fingerprint
    and the component that rows with an id and the same fingerprint have, if any;
    they link nothing themselves. Repeated rows get equal results.
    """
    prints = materialise(docs.select(F.col(id_col).cast("bigint").alias("doc_id"),
                                     fingerprint(F.col(text_col), words).alias("print")), "fingerprints")
    distinct = materialise(prints.where("doc_id is not null").groupBy("print").agg(F.min("doc_id").alias("id")),
                           "distinct-fingerprints")
    groups = smallest_reachable(link_fingerprints(distinct, bits))
    named = (distinct.join(groups, "id", "left")
             .select("print", F.coalesce("component", "id").alias("component_id")))
    return (prints.join(named, "print", "left")
            .select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"))


def keep_one(docs: DataFrame, words: int = SHINGLE, bits: int = BITS) -> DataFrame:
    """``docs`` with one document, that of the smallest id, of each component; rows without an id stay.

    Of several rows with that id the first in the order of their columns stays.
    """
    found = materialise(near_duplicates(docs, words, bits), "near-duplicates")
    dropped = materialise(found.where("doc_id <> component_id").select("doc_id").distinct(), "near-copies")
    kept = docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
    repeated = materialise(found.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"),
                           "repeated-ids")
    if repeated.isEmpty():
        return kept
    first = (kept.join(repeated, "doc_id", "left_semi").groupBy("doc_id")
             .agg(F.min(F.struct(*docs.columns)).alias("row")).select("row.*"))
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(first)
