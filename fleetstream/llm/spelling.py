"""Groups of spelling variants: words that differ by one letter, each led to its commonest form.

Near words are found with a position index: for every position and letter a bitset over
the vocabulary. Reading a word letter by letter, a few bitwise operations carry, for all
indexed words at once, the set that agrees so far and the sets that are one replaced, one
added or one missing letter away.

The vocabulary of a large corpus does not fit one index. Two words of which the shorter has
m letters, one edit apart, agree in the first half of these m letters or in the rest, so
words are dealt out by either half, and each share gets an index of its own.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from fleetstream.llm.common import broadcast_if_small, materialise

#: Maximal runs of Latin letters, once A-Z are lower-cased. All of them have one byte in Latin-1.
RUN = re.compile("[a-zÀ-ÿ]+")
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
MIN_LETTERS = 6
MIN_COUNT = 5
#: A word leads to a near word that occurs this many times as often.
DOMINANCE = 5
#: Letters of the words in one index, and distinct words that a task counts before it passes them on.
INDEX_LETTERS = 1 << 20
COUNTED_WORDS = 300_000
#: Bitset words (of 64 bits) that one step of a search works on.
STEP_WORDS = 1 << 16


def lower_ascii(text: str) -> str:
    """``text`` with only A-Z lower-cased."""
    return text.encode("utf-8", "surrogatepass").translate(LOWER).decode("utf-8", "surrogatepass")


def word_counts(docs: DataFrame, text_col: str = "text", min_letters: int = MIN_LETTERS) -> DataFrame:
    """``word, n``: how often each run of at least ``min_letters`` letters occurs in all texts."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()

        def packed() -> pa.RecordBatch:
            words = [word for word in held if len(word) >= min_letters]
            return pa.RecordBatch.from_arrays([pa.array(words, pa.string()),
                                               pa.array([held[word] for word in words], pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch["text"]:
                held.update(RUN.findall(lower_ascii(text.as_py())))
                if len(held) > COUNTED_WORDS:
                    yield packed()
                    held.clear()
        yield packed()

    texts = docs.select(F.col(text_col).alias("text")).where(F.col("text").isNotNull())
    return texts.mapInArrow(counted, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def letters(words: list[str], width: int) -> np.ndarray:
    """One row of ``width`` letters per word, as bytes; shorter words end in zeros."""
    return np.array([word.encode("latin-1") for word in words], f"S{width}").view(np.uint8).reshape(-1, width)


class PositionIndex:
    """Bitsets over words of ``short`` or one more letters: ``bits[position, letter]`` has the words with that
    letter there."""

    def __init__(self, words: np.ndarray, short: int):
        self.short = short
        present = np.unique(words)
        # Letters that no word has share the last, empty bitset.
        self.rows = np.full(256, len(present))
        self.rows[present] = np.arange(len(present))
        size = -(-len(words) // 64)
        self.bits = np.zeros((short + 1, len(present) + 1, size), np.uint64)
        for k in range(short + 1):
            held = np.zeros((len(present), size * 64), bool)
            held[:, :len(words)] = words[:, k] == present[:, None]
            self.bits[k, :-1] = np.packbits(held, axis=1, bitorder="little").view(np.uint64)
        self.every = np.bitwise_or.reduce(self.bits[0])
        self.are_short = self.bits[short, self.rows[0]]

    def near(self, asked: np.ndarray, size: int, half: int) -> tuple[np.ndarray, np.ndarray]:
        """For words of ``size`` letters, a bitset each of the words one edit away and of those with the same
        first ``half`` letters. A longer word is only compared with shorter ones."""
        same = np.tile(self.every, (len(asked), 1))
        replaced, added, missing = np.zeros((3, *same.shape), np.uint64)
        for k in range(size):
            row = self.rows[asked[:, k]]
            here = self.bits[k, row]
            if size == self.short:
                replaced = replaced & here | same & ~here
                added = (added | same) & self.bits[k + 1, row]
            else:
                missing = (missing & self.bits[k - 1, row] if k else missing) | same
            same = same & here
            if k == half - 1:
                start = same
        if size == self.short:
            return replaced & self.are_short | (added | same) & ~self.are_short, start
        return missing & self.are_short, start


def search(share: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Near words within a share of the vocabulary: ``word, n_near, less, near`` with the commonest near word and
    its negative count."""
    for (side, short), rows in share.groupby(["side", "short"]):
        # In this order, the lowest bit of a set is the word to prefer.
        held = rows[rows["indexed"]].sort_values(["n", "word"], ascending=[False, True])
        if held.empty:
            continue
        index = PositionIndex(letters(held["word"], short + 1), short)
        names, counts = held["word"].to_numpy(), held["n"].to_numpy()
        step = max(1, STEP_WORDS // len(index.every))
        for size, asked in rows[rows["asked"]].groupby(rows["word"].str.len()):
            words = asked["word"].to_numpy()
            for first in range(0, len(words), step):
                found, start = index.near(letters(words[first:first + step], short + 1), size, short // 2)
                found &= start if side == 0 else ~start
                hit = np.flatnonzero(found.any(axis=1))
                place = (found[hit] != 0).argmax(axis=1)
                lowest = found[hit, place]
                bit = np.bitwise_count((lowest & -lowest) - np.uint64(1))
                best = place * 64 + bit
                yield pd.DataFrame({"word": words[first + hit], "n_near": np.bitwise_count(found[hit]).sum(axis=1),
                                    "less": -counts[best], "near": names[best]})


def near_words(words: DataFrame, min_letters: int = MIN_LETTERS, index_letters: int = INDEX_LETTERS) -> DataFrame:
    """``word, n_near, near_n, near`` of every row of ``words`` (``word, n``) that has a near word: their number and
    the commonest of them, the first in code-point order if several are.

    Shares of the vocabulary that are too large for one index are cut into parts, and each part is compared
    with each other one in a task of its own.
    """
    size = F.length("word")
    total = words.agg(F.sum(size)).first()[0] or 0
    # A word meets words of its own length and longer ones, and shorter ones in another share.
    roles = F.explode(F.array(*[F.struct(F.lit(side).alias("side"), (size - less).alias("short"))
                                for side in (0, 1) for less in (0, 1)])).alias("role")
    half = F.floor(F.col("short") / 2).cast("int")
    dealt = (words.select("word", "n", roles).select("word", "n", "role.*").where(F.col("short") >= min_letters)
             .withColumn("half", F.when(F.col("side") == 0, F.left("word", half)).otherwise(
                 F.right("word", F.col("short") - half)))
             .withColumn("share", F.pmod(F.xxhash64("side", "short", "half"), F.lit(1 + 4 * total // index_letters))))
    full = (dealt.groupBy("share").agg(F.ceil(F.sum(size) / (2 * index_letters)).cast("int").alias("parts"))
            .where("parts > 1"))
    part = F.pmod(F.xxhash64("word"), "parts").cast("int")
    others = F.sequence(F.lit(0), F.col("parts") - 1)
    # Each word is indexed in its own part, for the words of all parts, and looked up in all parts.
    places = F.concat(
        F.transform(others, lambda k: F.struct(F.col("part").alias("held"), k.alias("by"), F.lit(True).alias("indexed"),
                                               (k == F.col("part")).alias("asked"))),
        F.transform(F.filter(others, lambda k: k != F.col("part")),
                    lambda k: F.struct(k.alias("held"), F.col("part").alias("by"), F.lit(False).alias("indexed"),
                                       F.lit(True).alias("asked"))))
    placed = (dealt.join(broadcast_if_small(materialise(full, "full-shares")), "share", "left")
              .withColumn("parts", F.coalesce("parts", F.lit(1))).withColumn("part", part)
              .select("word", "n", "side", "short", "share", F.explode(places).alias("place"))
              .select("word", "n", "side", "short", "share", "place.*"))

    def searched(share: pd.DataFrame) -> pd.DataFrame:
        return pd.concat([pd.DataFrame({"word": [], "n_near": [], "less": [], "near": []}), *search(share)])

    found = placed.groupBy("share", "held", "by").applyInPandas(searched, "word string, n_near bigint, less bigint, near string")
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("less", "near")).alias("best"))
            .select("word", "n_near", (-F.col("best.less")).alias("near_n"), F.col("best.near").alias("near")))


def last_forms(links: DataFrame) -> DataFrame:
    """``word, root``: where the links ``word, form`` end. Every round doubles the length of the steps."""
    steps = materialise(links.select("word", F.col("form").alias("root")), "forms")
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = materialise(steps.join(onward, "root", "left"), "forms")
        if further.where("next is not null").isEmpty():
            return steps
        steps = further.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(docs: DataFrame, text_col: str = "text", min_letters: int = MIN_LETTERS,
                      min_count: int = MIN_COUNT, dominance: int = DOMINANCE,
                      index_letters: int = INDEX_LETTERS) -> DataFrame:
    """Every word of at least ``min_letters`` letters and ``min_count`` occurrences with the word it is a variant of.

    Returns ``word, form, root, n, n_near, form_n``. Words are maximal runs of Latin letters, A-Z lower-cased.
    Near words differ by exactly one added, missing or replaced letter; ``n_near`` counts them. ``form`` is the
    commonest near word (of equally common ones the first in code-point order) if it occurs at least ``dominance``
    times as often, else null, and ``root`` is where the forms lead, the word itself if it has none.

    Null and empty texts have no words, repeated rows count each time, and an empty table gives no row. Texts are read
    whole, whatever their length; other columns are not used.
    """
    words = materialise(word_counts(docs, text_col, min_letters).where(F.col("n") >= min_count), "vocabulary")
    near = near_words(words, min_letters, index_letters)
    leads = F.col("near_n") >= dominance * F.col("n")
    judged = materialise(words.join(near, "word", "left").select(
        "word", F.when(leads, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(leads, F.col("near_n")).alias("form_n")), "variants")
    roots = last_forms(judged.where("form is not null"))
    return (judged.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
