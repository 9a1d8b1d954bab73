"""Documents packed into as few training sequences as possible.

Shares of the documents are packed independently, each by best fit with the longest first.
Dual-feasible functions give a lower bound for the number of sequences a share needs; a share that
meets its bound is finished. The others have a gap: they hand over the documents of their
emptiest sequences, which are dealt out anew and packed together, in ever fewer shares.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from fleetstream.llm.common import materialise
from fleetstream.llm.token_files import portions
from fleetstream.llm.word_encoder import shared_word_encoder

SEQUENCE_TOKENS = 2048
END_ID = 0
#: Pieces that are packed together. A share with a gap hands over one of so many sequences.
SHARE_PIECES = 20_000
HANDED_OVER = 32
#: Bytes of text that a task encodes at once.
TEXT_BYTES = 1 << 22
PIECE = "row bigint, doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
PLACE = PIECE + ", sequence_id bigint, offset bigint, open boolean"


def document_pieces(docs: DataFrame, tokenizer: str, tokens: int = SEQUENCE_TOKENS, id_col: str = "doc_id",
                    text_col: str = "text", end_id: int = END_ID) -> DataFrame:
    """Token counts and checksums of all documents, each followed by ``end_id``; longer ones than ``tokens`` are cut.

    ``row`` numbers the pieces, with gaps.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, row = shared_word_encoder(tokenizer), TaskContext.get().partitionId() << 40
        for batch in batches:
            for part in portions(batch, TEXT_BYTES):
                out = []
                for doc_id, ids in zip(part["doc_id"].to_pylist(), encoder.encode(part["text"].to_pylist())):
                    ids += end
                    for piece, start in enumerate(range(0, len(ids) // 4, tokens)):
                        held = ids[4 * start:4 * (start + tokens)]
                        out.append((row, doc_id, piece, start, len(held) // 4, zlib.crc32(held)))
                        row += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, kind) for values, kind in zip(zip(*out), KINDS)], NAMES)

    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"),
                        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    return texts.mapInArrow(cut, PIECE)


NAMES = [field.split()[0] for field in PIECE.split(", ")]
KINDS = [pa.int32() if name == "piece" else pa.int64() for name in NAMES]


def fewest(counts: np.ndarray) -> float:
    """A lower bound, not rounded, for the sequences that pieces need; ``counts`` has their number by length, up to a
    full sequence.

    A dual-feasible function gives lengths a weight such that no sequence holds more than 1. Tried are the
    length itself, the length with pieces that leave no room for one of ``k`` tokens counting in full and shorter ones
    than ``k`` not at all, and the length rounded down to multiples of a part of the sequence.
    """
    full = len(counts) - 1
    lengths = np.arange(full + 1)
    number, total = np.cumsum(counts), np.cumsum(counts * lengths)
    k = np.arange(1, full // 2 + 1)
    bound = max(total[-1] / full, *(number[-1] - number[full - k] + (total[full - k] - total[k - 1]) / full), 0)
    for parts in range(2, 65):
        scaled = lengths * parts
        weight = np.where(scaled % full == 0, lengths / full, scaled // full / (parts - 1))
        bound = max(bound, float(counts @ weight))
    return bound


def best_fit(lengths: np.ndarray, tokens: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence and offset of each piece, and the room left in each sequence. The longest pieces go first, each where
    the least room is left."""
    sequences, offsets = np.zeros((2, len(lengths)), np.int64)
    # Sequences by their room; the bits of ``rooms`` tell which rooms there are.
    by_room: dict[int, list[int]] = {}
    rooms, left = 0, []
    for k in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[k])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            sequence = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, sequence = tokens, len(left)
            left.append(room)
        sequences[k], offsets[k] = sequence, tokens - room
        left[sequence] = room = room - length
        by_room.setdefault(room, []).append(sequence)
        rooms |= 1 << room
    return sequences, offsets, np.array(left, np.int64)


def pack(pieces: DataFrame, tokens: int = SEQUENCE_TOKENS, share_pieces: int = SHARE_PIECES,
         handed_over: int = HANDED_OVER) -> DataFrame:
    """Give every row of ``document_pieces`` a ``sequence_id`` and its ``offset`` there.

    Rounds end when all sequences together meet the lower bound of all pieces, when every share meets its own, when
    one share holds all pieces handed over, or when more than three quarters of the pieces would be handed over.
    """
    rows = materialise(pieces, "pieces")
    # One row for each length.
    counts = np.zeros(tokens + 1, np.int64)
    for length, n in rows.groupBy("length").count().collect():
        counts[length] = n
    least, closed, turn, out = math.ceil(round(fewest(counts), 6)), 0, 0, None
    while True:
        shares = max(1, -(-rows.count() // share_pieces))
        packed = materialise(pack_shares(rows, shares, turn, tokens, handed_over), "packed")
        n, sequences, again, opened = packed.agg(
            F.count("*"), *[F.count_if(case) for case in (F.col("offset") == 0, F.col("open") & (F.col("offset") == 0),
                                                         F.col("open"))]).first()
        last = shares == 1 or not again or 4 * opened > 3 * n or closed + sequences == least
        kept = packed if last else packed.where("not open")
        out = kept if out is None else out.unionByName(kept)
        if last:
            return out.drop("row", "open")
        closed, turn, rows = closed + sequences - again, turn + 1, packed.where("open").select(*NAMES)


def pack_shares(rows: DataFrame, shares: int, turn: int, tokens: int, handed_over: int) -> DataFrame:
    """Pack each of ``shares`` random shares; ``open`` marks the pieces that a share with a gap hands over."""

    def packed(share: pa.Table) -> pa.Table:
        number = share["share"][0].as_py()
        share = share.drop_columns("share").sort_by("row")
        lengths = share["length"].to_numpy()
        sequences, offsets, left = best_fit(lengths, tokens)
        gap = len(left) - fewest(np.bincount(lengths, minlength=tokens + 1))
        opened = np.zeros(len(left), bool)
        if gap > 1e-6:
            opened[np.argsort(-left, kind="stable")[:-(-len(left) // handed_over)]] = True
        first = (turn << 56) + (number << 24)
        for name, values in (("sequence_id", first + sequences), ("offset", offsets), ("open", opened[sequences])):
            share = share.append_column(name, pa.array(values))
        return share

    share = F.pmod(F.xxhash64("row", F.lit(turn)), F.lit(shares))
    return rows.withColumn("share", share).groupBy("share").applyInArrow(packed, PLACE)


def pack_documents(docs: DataFrame, tokenizer: str, tokens: int = SEQUENCE_TOKENS, id_col: str = "doc_id",
                   text_col: str = "text", end_id: int = END_ID, share_pieces: int = SHARE_PIECES) -> DataFrame:
    """Tokenize whole documents and pack them into sequences of at most ``tokens`` tokens.

    Returns one row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``. A document is its ids
    and ``end_id``; only documents longer than a sequence are cut, into full pieces and a rest. ``start`` counts the
    document's ids before the piece, ``offset`` those before it in its sequence, and ``ids_crc32`` is the checksum of its
    ids as little-endian unsigned 32-bit integers. ``tokenizer`` is the file of a tokenizer that drops white space and marks
    the ends of words, at the same path on every executor.

    Null and empty texts are documents of one token. Every row is a document of its own, repeated rows, repeated ids and
    rows without an id too. An empty table gives no row.
    """
    return pack(document_pieces(docs, tokenizer, tokens, id_col, text_col, end_id), tokens, share_pieces)
