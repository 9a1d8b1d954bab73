"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from fleetstream.session import run_folder

#: ASCII white space, which separates words in every operator that counts them.
SPACES = r"[\x20\x09-\x0D]+"
BROADCAST_ROWS = 2_000_000
LABELLED_ROWS = 20_000


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Cuts the lineage: what follows neither repeats the work before it nor needs
    the executors that did it.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcasting if it has at most ``max_rows`` rows.

    Meant for materialised tables of a few fixed-width columns, so that rows bound
    the bytes too; a larger table is returned as it is and joins by a shuffle.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def tokens(text: Column) -> Column:
    """Words of a text in lower case, without punctuation; null and blank texts have none."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+"), "")


def token_hashes(text: Column) -> Column:
    """``tokens`` as 64-bit hashes, which take less room and compare faster."""
    return F.transform(tokens(text), lambda word: F.xxhash64(word))


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """Whether a document is kept out of training: a fixed fifth, chosen by the checksum of its id."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds == 0


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, id_col: str = "doc_id",
                    text_col: str = "text", max_rows: int = LABELLED_ROWS) -> DataFrame:
    """Texts and labels (``text``, ``label``) of at most ``max_rows`` training documents.

    The bound is what a single training task reads; the rows are the first in the
    order of a hash of their ids, so reruns agree. Held-out documents and null
    labels never enter; of several labels of a document the largest counts.
    """
    chosen = (labels.select(F.col(id_col).alias("id"), F.col(label).cast("int").alias("label"))
              .where(F.col("id").isNotNull() & F.col("label").isNotNull() & ~held_out(F.col("id")))
              .groupBy("id").agg(F.max("label").alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(max_rows))
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "id").repartition(1).sortWithinPartitions(F.xxhash64("id"), "id", "text")
