"""Words of many texts at once, as byte ranges and 64-bit hashes in numpy arrays.

Texts are joined with a blank, so a batch of any number of documents costs a
handful of array operations. Two notions of a word are used: runs of bytes other
than ASCII white space, and runs of ASCII digits, lower-case letters and
non-ASCII characters (for which callers lower-case A-Z first).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

BLANKS = b" \t\n\v\f\r"
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))

# Text bytes handled at a time; a longer text is handled alone.
SLICE_BYTES = 1 << 20

_SPACED = np.ones(256, bool)
_SPACED[list(BLANKS)] = False
_ALNUM = np.zeros(256, bool)
_ALNUM[48:58] = _ALNUM[97:123] = _ALNUM[128:] = True

_MULTIPLIER = 0x9E3779B97F4A7C15
_BASE = 0xD6E8FEB86659FD93
_LONG_WORD = 256


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@dataclass
class Words:
    """Words of a batch: ``data[start[i]:end[i]]`` is word ``i``; ``first[t]`` is text ``t``'s first word."""

    data: bytes
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.start)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        """Number of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash per word, from its bytes eight at a time."""
        size = self.end - self.start
        out = mixed(size.astype(np.uint64) + np.uint64(1))
        padded = self.data + b"\0" * 8
        eights = np.ndarray((len(padded) - 7,), "<u8", padded, strides=(1,))
        keep = np.array([(1 << (8 * n)) - 1 for n in range(9)], np.uint64)
        rest = np.flatnonzero(size <= _LONG_WORD)
        done = 0
        while len(rest):
            left = size[rest] - done
            part = eights[self.start[rest] + done] & keep[np.minimum(left, 8)]
            out[rest] = mixed((out[rest] ^ part) * np.uint64(_MULTIPLIER))
            done += 8
            rest = rest[left > 8]
        for i in np.flatnonzero(size > _LONG_WORD):
            out[i] = xxhash.xxh3_64_intdigest(self.data[self.start[i]:self.end[i]])
        return out

    def between(self, a: int, b: int) -> list[bytes]:
        """Words ``a`` to ``b`` (exclusive) as byte strings."""
        return [self.data[s:e] for s, e in zip(self.start[a:b].tolist(), self.end[a:b].tolist())]


def find_words(texts: list[bytes], alnum: bool = False) -> Words:
    """Words of ``texts``: between ASCII white space or, with ``alnum``, of letters and digits only."""
    data = b" ".join(texts)
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = (_ALNUM if alnum else _SPACED)[np.frombuffer(data, np.uint8)]
    step = np.diff(inside)
    start, end = np.flatnonzero(step == 1), np.flatnonzero(step == -1)
    text_start = np.cumsum([0] + [len(t) + 1 for t in texts])
    return Words(data, start, end, np.searchsorted(start, text_start))


def windows(h: np.ndarray, n: int) -> np.ndarray:
    """Hash of every ``n`` consecutive entries of ``h`` (``len(h) - n + 1`` values)."""
    if len(h) < n:
        return np.zeros(0, np.uint64)
    total = len(h) - n + 1
    out, length, block, size = np.zeros(total, np.uint64), 0, h, 1
    power = lambda k: np.uint64(pow(_BASE, k, 1 << 64))
    while True:
        if n & size:
            out = out + block[length:length + total] * power(length)
            length += size
        if length == n:
            return mixed(out)
        block = block[:-size] + block[size:] * power(size)
        size *= 2


def inside_text(first: np.ndarray, n: int) -> np.ndarray:
    """Start positions of the ``n``-word windows that lie within one text."""
    total = int(first[-1])
    ok = np.ones(max(0, total - n + 1), bool)
    for back in range(1, n):
        at = first[1:-1] - back
        ok[at[(at >= 0) & (at < len(ok))]] = False
    return np.flatnonzero(ok)


def text_slices(batch: pa.RecordBatch, text: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Parts of ``batch`` with their texts as UTF-8 (null: empty), about ``limit`` bytes each."""
    texts = batch.column(batch.schema.get_field_index(text)).cast(pa.large_binary())
    sizes = np.diff(np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1])
    start, held = 0, 0
    for i, size in enumerate(sizes.tolist()):
        if held and held + size > limit:
            yield batch.slice(start, i - start), [t or b"" for t in texts.slice(start, i - start).to_pylist()]
            start, held = i, 0
        held += size
    if start < batch.num_rows:
        yield batch.slice(start), [t or b"" for t in texts.slice(start).to_pylist()]
