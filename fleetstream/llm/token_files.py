"""Token ids of a corpus as one long array, with compressed document boundaries.

A token file is a Parquet folder whose rows are segments of the array, so Spark
writes it to and reads it from any store, and a lost task is simply repeated. A
segment holds the ids of some consecutive documents, in 2 bytes each where the
vocabulary allows, and Elias-Fano coded ends of its documents.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from fleetstream.llm.common import materialise
from fleetstream.llm.elias_fano import EliasFano

END_ID = 0
SEGMENT_TOKENS = 1 << 22
CACHED_PIECES = 1_000_000
SEGMENT = ("part bigint, segment bigint, before bigint, n_tokens bigint, id_bytes bigint, ids binary, "
           "doc_ids array<bigint>, width bigint, low binary, high binary, steps binary")
#: Kinds of ASCII characters: 1 space, 2 letters, 3 digits, 4 punctuation, 5 apostrophes, which begin endings such as
#: 's, and bars, which stand in special tokens, 6 other white space. Control characters are of no kind.
KINDS = np.array([0 if ord(c) > 127 else 1 if c == " " else 6 if c in "\t\n\v\f\r" else 5 if c in "'|" else 2 if c.isalpha()
                  else 3 if c.isdigit() else 4 if c.isprintable() else 0 for c in map(chr, range(256))], np.uint8)
#: Latin, Greek and Cyrillic letters of two bytes; all other characters beyond ASCII are of no kind.
LETTERS = "À-ÖØ-öø-ʯΆΈ-ΊΌΎ-ΡΣ-ώЀ-ҁҊ-ԯ"
IS_LETTER = np.array([bool(re.match(f"[{LETTERS}]", chr(c))) for c in range(0x800)])
#: Pieces that the tokenizer does not split any further before it merges bytes.
WORD = re.compile(f" ?(?:[A-Za-z{LETTERS}]+|[0-9]+)")
#: The characters that stand for bytes in the vocabularies of byte-level tokenizers: printable ones for themselves, the
#: others from U+0100 on. Line breaks are left out, as they separate words here.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
SYMBOLS = {byte: 256 + k for k, byte in enumerate(b for b in range(256) if b not in PRINTABLE) if byte != 10}


def pieces(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Texts cut into pieces that a byte-level tokenizer treats independently, and the number of the first piece
    of each text, with their total at the end.

    Cuts are made where the kind of character changes, but for those between a space
    and what follows it, and around a line break or tab before a word. A cut left out
    only makes a piece longer.
    """
    _, offsets, content = texts.buffers()
    bounds = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1]
    first, last = bounds[[0, -1]]
    held = np.frombuffer(content or b"", np.uint8)[first:last]
    kinds = KINDS[held]
    leads = np.flatnonzero((held >= 0xC3) & (held <= 0xD4))
    leads = leads[IS_LETTER[(held[leads] & 31).astype(np.int16) << 6 | held[leads + 1] & 63]]
    kinds[leads] = kinds[leads + 1] = 2
    before, after = kinds[:-1], kinds[1:]
    plain = (kinds > 1) & (kinds < 5)
    blank = (kinds == 1) | (kinds == 6)
    cut = np.zeros(last - first + 1, bool)
    cut[bounds - first] = True
    breaks = np.flatnonzero((before == 6) & ((after == 2) | (after == 3)) & ~cut[1:-1])
    cut[1:-1] |= (before != after) & plain[:-1] & plain[1:] | (plain | (kinds == 5))[:-1] & blank[1:]
    cut[breaks] = cut[breaks + 1] = True
    starts = (np.flatnonzero(cut) + first).astype(np.int32)
    return (pa.StringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), content or pa.py_buffer(b"")),
            np.searchsorted(starts, bounds))


class Encoder:
    """Encodes texts with a byte-level tokenizer of the ``tokenizers`` library; each distinct piece is encoded
    once and remembered."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.known: dict[bytes, bytes] = {}

    def learn(self, new: list[bytes]) -> None:
        """Encode pieces and remember their ids. Words go straight to the tokenizer's model, which takes a third of
        the time, unless a normalizer may change them."""
        texts = [piece.decode() for piece in new]
        words = list(filter(WORD.fullmatch, texts)) if self.tokenizer.normalizer is None else []
        ids, ends = [], [0]
        for symbols in "\n".join(words).encode().decode("latin-1").translate(SYMBOLS).split("\n"):
            ids += [token.id for token in self.tokenizer.model.tokenize(symbols)]
            ends.append(len(ids) * self.kind.itemsize)
        held = np.array(ids, self.kind).tobytes()
        for word, first, end in zip(words, ends, ends[1:]):
            self.known[word.encode()] = held[first:end]
        others = [text for text in texts if text.encode() not in self.known]
        for piece, found in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            self.known[piece.encode()] = np.array(found.ids, self.kind).tobytes()

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one text after the other, and the end of each text among them."""
        cut, firsts = pieces(texts)
        coded = cut.dictionary_encode()
        distinct, which = coded.dictionary.cast(pa.binary()).to_pylist(), coded.indices.to_numpy()
        if len(self.known) > CACHED_PIECES:
            self.known = {}
        self.learn([piece for piece in distinct if piece not in self.known])
        found = [self.known[piece] for piece in distinct]
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // self.kind.itemsize
        counts = sizes[which]
        ends = np.concatenate([[0], np.cumsum(counts)])
        # Position of each id among those of the distinct pieces.
        places = np.repeat((np.cumsum(sizes) - sizes)[which] - ends[:-1], counts) + np.arange(ends[-1])
        return np.frombuffer(b"".join(found), self.kind)[places], ends[firsts[1:]]


@cache
def shared_encoder(path: str) -> Encoder:
    """One encoder for all tasks that a Python worker runs, so that later tasks know the pieces of earlier ones."""
    return Encoder(path)


def write_tokens(docs: DataFrame, tokenizer: str, path: str, id_col: str = "doc_id", text_col: str = "text",
                 end_id: int = END_ID, segment_tokens: int = SEGMENT_TOKENS) -> None:
    """Write the ids of all texts, in ascending order of document id, each followed by ``end_id``.

    ``tokenizer`` is the file of a byte-level tokenizer, at the same path on every
    executor. Null texts count as empty; rows without an id come first; rows with
    equal ids stand in the order of their texts.
    """

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, part = shared_encoder(tokenizer), TaskContext.get().partitionId()
        number = before = size = 0
        ids, lengths, names = [], [], []

        def packed() -> pa.RecordBatch:
            ends = EliasFano.encode(np.cumsum(np.concatenate(lengths)))
            values = [part, number, before, size, encoder.kind.itemsize, b"".join(ids), names, ends.width, ends.low,
                      ends.high, ends.steps]
            return pa.RecordBatch.from_arrays([pa.array([v], pa.list_(pa.int64()) if v is names else None) for v in values],
                                              COLUMNS)

        for batch in batches:
            for docs in portions(batch, segment_tokens):
                found, ends = encoder.encode(docs["text"])
                ids.append(np.insert(found, ends, end_id).tobytes())
                lengths.append(np.diff(ends, prepend=0) + 1)
                names.extend(docs["id"].to_pylist())
                size += len(found) + len(ends)
                if size >= segment_tokens:
                    yield packed()
                    number, before, size, ids, lengths, names = number + 1, before + size, 0, [], [], []
        if ids:
            yield packed()

    (docs.select(F.col(id_col).cast("bigint").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
     .repartitionByRange("id").sortWithinPartitions("id", "text")
     .mapInArrow(segments, SEGMENT).write.option("compression", "zstd").parquet(path))


def portions(batch: pa.RecordBatch, most: int) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of a batch whose texts have up to ``most`` bytes together, or a single longer one."""
    sizes = pc.binary_length(batch["text"]).to_numpy()
    ends, first = np.cumsum(sizes), 0
    while first < len(ends):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] - sizes[first] + most, "right")))
        yield batch.slice(first, last - first)
        first = last


COLUMNS = [field.split()[0] for field in SEGMENT.split(", ")]


def read_tokens(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """Documents of a token file: ``doc_id, start, n_tokens, ids_crc32`` and, on request, ``ids``.

    ``start`` counts the ids of all documents before; ``ids_crc32`` is the checksum
    of the document's ids as little-endian unsigned 32-bit integers.
    """
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint" + ", ids array<bigint>" * with_ids

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for row in pdf.itertuples():
                ids = np.frombuffer(row.ids, f"<u{row.id_bytes}").astype("<u4")
                ends = EliasFano(len(row.doc_ids), row.width, row.low, row.high, row.steps).decode()
                starts = np.concatenate([[0], ends[:-1]])
                out = {"doc_id": pd.array(list(row.doc_ids), "Int64"), "start": starts + row.before + row.offset,
                       "n_tokens": ends - starts,
                       "ids_crc32": [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)]}
                if with_ids:
                    out["ids"] = [ids[a:b].astype(np.int64) for a, b in zip(starts, ends)]
                yield pd.DataFrame(out)

    stored = spark.read.parquet(path)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each task that wrote the file.
    offsets = materialise(stored.groupBy("part").agg(F.sum("n_tokens").alias("held")), "token-parts").select(
        "part", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("offset"))
    return stored.join(F.broadcast(offsets), "part").mapInPandas(documents, schema)
