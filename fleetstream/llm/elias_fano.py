"""Elias-Fano coding of ascending integers."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: The position of every so many-th value is stored, so a lookup reads a bounded stretch.
STEP = 512


@dataclass(frozen=True)
class EliasFano:
    """``count`` ascending integers in about ``2 + log2(largest / count)`` bits each.

    The ``width`` low bits of each value are packed side by side in ``low``. The rest
    is written in ``high`` as one set bit per value, at the position of value's high
    part plus index, so the i-th set bit gives the i-th value.
    """

    count: int
    width: int
    low: bytes
    high: bytes
    steps: bytes

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.int64)
        count, largest = len(values), int(values[-1]) if len(values) else 0
        width = max(0, (largest // max(1, count)).bit_length() - 1)
        low = np.packbits((values[:, None] >> np.arange(width)) & 1, axis=None, bitorder="little")
        places = (values >> width) + np.arange(count)
        high = np.zeros(int(places[-1]) + 1 if count else 0, np.uint8)
        high[places] = 1
        return cls(count, width, low.tobytes(), np.packbits(high, bitorder="little").tobytes(),
                   places[::STEP].astype("<u4").tobytes())

    def __getitem__(self, index: int) -> int:
        """The value at ``index``, found from the nearest stored position before it."""
        if not 0 <= index < self.count:
            raise IndexError(index)
        stored = np.frombuffer(self.steps, "<u4")
        first = int(stored[index // STEP])
        end = int(stored[index // STEP + 1]) + 1 if index // STEP + 1 < len(stored) else 8 * len(self.high)
        bits = np.unpackbits(np.frombuffer(self.high, np.uint8)[first // 8:(end + 7) // 8], bitorder="little")
        place = int(np.flatnonzero(bits[first % 8:])[index % STEP]) + first
        at = index * self.width
        part = np.unpackbits(np.frombuffer(self.low, np.uint8)[at // 8:(at + self.width + 7) // 8], bitorder="little")
        low = int(part[at % 8:at % 8 + self.width] @ (1 << np.arange(self.width, dtype=np.int64)))
        return (place - index << self.width) | low

    def decode(self) -> np.ndarray:
        """All values."""
        places = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little"))
        bits = np.unpackbits(np.frombuffer(self.low, np.uint8), count=self.count * self.width, bitorder="little")
        low = bits.reshape(self.count, self.width) @ (1 << np.arange(self.width, dtype=np.int64))
        return (places - np.arange(self.count) << self.width) | low
