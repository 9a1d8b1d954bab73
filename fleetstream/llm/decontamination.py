"""Finding test passages in training documents with spaced-seed hashing.

A seed hashes the words at some positions of a short span and ignores the rest,
so a changed word at an ignored position does not hide a passage. Documents and
test items that share a seed are compared word by word around it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window, functions as F

from fleetstream.llm.common import broadcast_if_small, materialise, token_hashes

#: 1: the word enters the hash. Any 16 words of which up to 3 differ have a place where one of the masks fits.
MASKS = ("1101111", "1011010011", "111000100101")
#: With these, any 7 to 15 words of which up to a fifth differ have such a place too.
SHORT_MASKS = ("11101", "10000111")
#: Items of fewer words are found only as exact copies.
INEXACT = 7
WINDOW = 16
SIMILARITY = 0.8
BLOCK = 8
#: Seeds of test items held in memory at once; a larger collection is searched in several passes.
BLOCK_SEEDS = 1_000_000


def masks_for(size: int) -> tuple[str, ...]:
    """Masks that find an item of ``size`` words."""
    if size >= WINDOW:
        return MASKS
    return MASKS + SHORT_MASKS if size >= min(map(len, SHORT_MASKS)) else ("1" * size,)


def seeds(frame: DataFrame, words: str, masks: tuple[str, ...], *keep: str) -> DataFrame:
    """One row per mask and place in the array column ``words``: ``at`` and ``seed``."""
    places = F.size(words) - min(map(len, masks))
    placed = frame.select(*keep, words, F.explode(F.when(places >= 0, F.sequence(F.lit(0), places))).alias("at"))
    hashes = [F.when(F.col("at") + len(mask) <= F.size(words),
                     F.xxhash64(F.lit(mask), *[F.get(words, F.col("at") + i) for i, used in enumerate(mask) if used == "1"]))
              for mask in masks]
    return placed.select(*keep, words, "at", F.explode(F.array(*hashes)).alias("seed"))


def find_overlaps(docs: DataFrame, tests: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text",
                  similarity: float = SIMILARITY, inexact: int = INEXACT) -> DataFrame:
    """Documents that contain a passage of a test item: ``doc_id, item_id, overlap, word``.

    A passage counts if in ``WINDOW`` words of the item, in order, at least
    ``similarity`` of the words are the document's; letters' case and punctuation do
    not matter. ``overlap`` is the best such share and ``word`` the document's word
    at which the item would begin (negative if its beginning is missing). Null and
    empty texts contain nothing. Items shorter than ``WINDOW`` are compared as a whole,
    those of fewer than ``inexact`` words only for exact copies, be it a single word.
    Rows with the same id, or without one, count as one document.
    """
    items = materialise(tests.select(F.col(item_col).alias("item_id"), token_hashes(F.col(item_text_col)).alias("theirs"))
                        .distinct().withColumn("item", F.xxhash64("item_id", "theirs")), "test-items")
    total, sizes = items.where(F.size("theirs") > 0).agg(F.sum(F.size("theirs") * len(MASKS + SHORT_MASKS)),
                                                         F.collect_set(F.least(F.size("theirs"), F.lit(WINDOW)))).first()
    groups = {masks_for(n): [m for m in sizes if masks_for(m) == masks_for(n)] for n in sizes or [WINDOW]}
    passes = (total or 0) // BLOCK_SEEDS + 1
    placed = seeds(docs.select(F.col(id_col).alias("doc_id"), token_hashes(F.col(text_col)).alias("ours")), "ours",
                   tuple(sorted({mask for masks in groups for mask in masks})), "doc_id")
    # Hits on the same alignment are checked in blocks of places; ``first`` is where the block's surroundings begin in the document.
    ahead = WINDOW - 1
    first = F.greatest(F.col("word") + F.col("block") - ahead, F.lit(0))
    found = []
    for k in range(passes):
        part = items.where(F.pmod("item", F.lit(passes)) == k)
        places = [seeds(part.where(F.least(F.size("theirs"), F.lit(WINDOW)).isin(held)), "theirs", masks, "item")
                  for masks, held in groups.items()]
        # Of a seed's places in an item, those with the same words around them find the same passages, so one stands for all.
        around = F.xxhash64(F.least("at", F.lit(ahead)), F.slice("theirs", F.greatest(F.col("at") - ahead, F.lit(0)) + 1,
                                                                 F.least("at", F.lit(ahead)) + WINDOW))
        known = (reduce(DataFrame.unionByName, places).where("seed is not null")
                 .groupBy("item", "seed", F.when(F.size("theirs") < WINDOW, F.col("at")).otherwise(around))
                 .agg(F.min("at").alias("item_at")).select("item", "seed", "item_at"))
        found.append(placed.join(F.broadcast(known), "seed")
                     .select("doc_id", "item", "ours", (F.col("at") - F.col("item_at")).alias("word"),
                             (F.col("item_at") - F.col("item_at") % BLOCK).alias("block"))
                     .select("doc_id", "item", "word", "block", F.slice("ours", first + 1, ahead + BLOCK + WINDOW).alias("ours"))
                     .groupBy("doc_id", "item", "word", "block").agg(F.first("ours").alias("ours")))
    last = F.least(F.col("block") + BLOCK + WINDOW, F.size("theirs")) - 1
    pairs = (reduce(DataFrame.unionByName, found).join(items, "item")
             .select("*", F.explode(F.sequence(F.greatest(F.col("block") - ahead, F.lit(0)), last)).alias("at")))
    same = F.get("ours", F.col("word") + F.col("at") - first) == F.get("theirs", F.col("at"))
    window = Window.partitionBy("doc_id", "item", "word", "block").orderBy("at").rowsBetween(1 - WINDOW, 0)
    return (pairs.select("doc_id", "item_id", "item", "word", "block", "at", F.coalesce(same.cast("int"), F.lit(0)).alias("same"),
                         F.least(F.lit(WINDOW), F.size("theirs")).alias("width"))
            .select("doc_id", "item_id", "word", "width", (F.sum("same").over(window) / F.col("width")).alias("overlap"))
            .where(F.col("overlap") >= F.when(F.col("width") < inexact, 1.0).otherwise(similarity))
            .groupBy("doc_id", "item_id").agg(F.max("overlap").alias("overlap"), F.min("word").alias("word")))


def remove_overlaps(docs: DataFrame, tests: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text contains a test passage.

    Every row is judged by its own text, whatever its id, which may be null or repeated. Rows with null and empty
    texts stay.
    """
    digest = F.md5(F.coalesce("text", F.lit("")))
    leaks = materialise(find_overlaps(docs.select(digest.alias("_digest"), "text"), tests, "_digest")
                        .select(F.col("doc_id").alias("_digest")).distinct(), "leaks")
    return docs.withColumn("_digest", digest).join(broadcast_if_small(leaks), "_digest", "left_anti").select(docs.columns)
