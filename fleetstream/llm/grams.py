"""Hashed word features of many texts at once, with numpy on their bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

CHUNK_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))

#: Kind of each byte: 0 white space, 1 letter, digit or part of a non-ASCII character, 2 punctuation.
KINDS = np.array([0 if chr(b) in " \t\n\v\f\r" else 1 if b > 127 or chr(b).isalnum() else 2 for b in range(256)],
                 np.uint8)


class Tokens:
    """Tokens (runs of letters and digits, or of punctuation) of a chunk of texts.

    ``hashes`` has one 64-bit hash per token, of its lower-cased bytes; ``starts``
    and ``ends`` are byte positions in ``data``; ``texts`` numbers the text of each.
    """

    def __init__(self, texts: list[bytes]):
        self.data = np.frombuffer(b"\n".join(texts).lower() + b"\n", np.uint8)
        kinds = KINDS[self.data]
        change = np.flatnonzero(np.diff(kinds, prepend=np.uint8(0)))
        ends = np.append(change[1:], len(kinds))
        real = kinds[change] > 0
        self.starts, self.ends = change[real], ends[real]
        self.kinds = kinds[self.starts]
        self.offsets = np.cumsum([0] + [len(t) + 1 for t in texts])
        self.texts = np.searchsorted(self.offsets, self.starts, "right") - 1
        power = np.multiply.accumulate(np.full(len(self.data), _BASE))
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * power)])
        self._back = np.multiply.accumulate(np.full(len(self.data), _INVERSE))
        self.hashes = self.between(self.starts, self.ends)

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of the bytes from each start to its end; equal bytes have equal hashes anywhere."""
        return mix((self._sums[ends] - self._sums[starts]) * self._back[starts])


    def repeats(self) -> np.ndarray:
        """Whether each token is a word that stands one or two tokens earlier in the same text too."""
        out = np.zeros(len(self.hashes), bool)
        for k in (1, 2):
            out[k:] |= (self.hashes[k:] == self.hashes[:-k]) & (self.texts[k:] == self.texts[:-k]) & (self.kinds[k:] == 1)
        return out


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit hashes over all bits."""
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(29))


def chunks(texts, most: int = CHUNK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts as UTF-8, up to ``most`` bytes together, each with the number of its first one."""
    first, held, size = 0, [], 0
    for i, text in enumerate(texts):
        raw = (text or "").encode("utf-8", "replace")
        if held and size + len(raw) > most:
            yield first, held
            first, held, size = i, [], 0
        held.append(raw)
        size += len(raw)
    if held:
        yield first, held
