"""Elias-Fano coding of ascending numbers, with access to any of them.

The low bits of each number are stored side by side; the high ones as gaps, each number
a one after as many zeros as the high part grew. That takes about two bits per number
more than the low bits, whatever the numbers are. Places of some of the ones are kept,
so that the n-th is found by looking at a few bytes.
"""

from __future__ import annotations

import numpy as np

_HEADER = np.dtype([("count", "<u4"), ("low_bits", "u1")])
EVERY = 256  # ones between two whose places are kept


def encode(numbers: np.ndarray) -> bytes:
    """Bytes that hold ``numbers`` (ascending, from 0 up, under 2 ** 63)."""
    numbers = np.asarray(numbers, np.uint64)
    count = len(numbers)
    top = int(numbers[-1]) if count else 0
    low_bits = max(0, (top // count).bit_length() - 1) if count else 0
    high = (numbers >> np.uint64(low_bits)).astype(np.int64) + np.arange(count)
    ones = np.zeros(int(high[-1]) + 1 if count else 0, np.uint8)
    ones[high] = 1
    low = (numbers[:, None] >> np.arange(low_bits, dtype=np.uint64) & np.uint64(1)).astype(np.uint8)
    header = np.array([(count, low_bits)], _HEADER)
    return b"".join([header.tobytes(), high[::EVERY].astype("<u4").tobytes(),
                     np.packbits(low.ravel(), bitorder="little").tobytes(),
                     np.packbits(ones, bitorder="little").tobytes()])


class Numbers:
    """The numbers that ``encode`` put into ``data``."""

    def __init__(self, data: bytes):
        header = np.frombuffer(data, _HEADER, 1)[0]
        self.count, self.low_bits = int(header["count"]), int(header["low_bits"])
        places = -(-self.count // EVERY)
        at = _HEADER.itemsize
        self.places = np.frombuffer(data, "<u4", places, at)
        at += 4 * places
        size = -(-self.count * self.low_bits // 8)
        self.low, self.high = np.frombuffer(data, np.uint8, size, at), np.frombuffer(data, np.uint8, -1, at + size)

    def __len__(self) -> int:
        return self.count

    def _low(self, start: int, stop: int) -> np.ndarray:
        """Low parts of the numbers ``start`` to ``stop`` (exclusive)."""
        first, last = start * self.low_bits, stop * self.low_bits
        bits = np.unpackbits(self.low[first // 8:-(-last // 8)], bitorder="little")[first % 8:][:last - first]
        return bits.reshape(stop - start, self.low_bits).astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))

    def __getitem__(self, n: int) -> int:
        """The ``n``-th number, found from the nearest kept place before it."""
        if not 0 <= n < self.count:
            raise IndexError(n)
        place, left = int(self.places[n // EVERY]), n % EVERY
        byte, skipped = place // 8, place % 8
        while True:
            bits = np.flatnonzero(np.unpackbits(self.high[byte:byte + 64], bitorder="little")[skipped:])
            if left < len(bits):
                place = byte * 8 + skipped + int(bits[left])
                return (place - n) << self.low_bits | int(self._low(n, n + 1)[0])
            left, byte, skipped = left - len(bits), byte + 64, 0

    def all(self) -> np.ndarray:
        """Every number, in order."""
        high = np.flatnonzero(np.unpackbits(self.high, bitorder="little")) - np.arange(self.count)
        return high << self.low_bits | self._low(0, self.count)
