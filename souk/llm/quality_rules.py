"""Rejecting poor documents by rules, the cheapest way round.

Rules differ in what they cost and in how much they reject. Both are measured on a
sample, and every document then meets the rules in the order of rejections per second,
up to the first that it fails. The order changes the time taken, never the verdict.
"""

from __future__ import annotations

import re
import time
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from souk.llm.words import BLANKS, find_words, mixed, text_slices, windows

SAMPLE_ROWS = 500
_SYMBOLS = b"[#*$%&|<>]"
_CONTINUED = bytes(range(128, 192))  # bytes of a character after its first

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


@dataclass(frozen=True)
class Rule:
    """``fails(text, words)``: whether a document (its UTF-8 text and words) is to be rejected."""

    name: str
    fails: Callable[[bytes, list[bytes]], bool]


def _mostly_symbols(text: bytes, words: list[bytes]) -> bool:
    return 10 * sum(len(re.findall(_SYMBOLS, w)) > 0 for w in words) > 6 * len(words)


def _mostly_capitals(text: bytes, words: list[bytes]) -> bool:
    upper = len(text) - len(text.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    lower = len(text) - len(text.translate(None, b"abcdefghijklmnopqrstuvwxyz"))
    return 10 * upper > 6 * (upper + lower) and upper > 40


def _odd_word_length(text: bytes, words: list[bytes]) -> bool:
    chars = len(text.translate(None, BLANKS + _CONTINUED))
    return not 2 * len(words) <= chars <= 25 * len(words)


def _few_different_words(text: bytes, words: list[bytes]) -> bool:
    return len(words) >= 50 and max(Counter(words).values()) * 10 > 4 * len(words)


def _repeated_words(text: bytes, words: list[bytes]) -> bool:
    return 10 * sum(a == b for a, b in zip(words, words[1:])) > 3 * len(words)


def _hardly_any_content(text: bytes, words: list[bytes]) -> bool:
    return len(text) >= 1000 and 12 * len(zlib.compress(text, 1)) < len(text)


RULES = (Rule("symbols", _mostly_symbols), Rule("capitals", _mostly_capitals), Rule("word_length", _odd_word_length),
         Rule("top_word", _few_different_words), Rule("repeated_words", _repeated_words),
         Rule("compression", _hardly_any_content))


def order_rules(texts: list[bytes], rules: tuple[Rule, ...]) -> list[int]:
    """Numbers of ``rules`` by what they reject of ``texts`` per second, most first."""
    words = [t.split() for t in texts]
    gain = []
    for rule in rules:
        began = time.perf_counter()
        rejected = sum(rule.fails(t, w) for t, w in zip(texts, words) if w)
        gain.append((rejected + 0.5) / (time.perf_counter() - began + 1e-6))
    return sorted(range(len(rules)), key=lambda i: -gain[i])


def measure(texts: list[bytes]) -> list[np.ndarray]:
    """For each text: words, their characters, symbols, repeated lines, and words in repeated five-word windows."""
    words = find_words(texts)
    data = np.frombuffer(words.data, np.uint8)
    edges = np.cumsum([0] + [len(t) + 1 for t in texts])

    def per_text(chosen: bytes) -> np.ndarray:
        table = np.zeros(256, bool)
        table[list(chosen)] = True
        places = np.flatnonzero(table[data])
        return np.diff(np.searchsorted(places, edges))

    chars = np.diff(edges) - 1 - per_text(BLANKS + _CONTINUED)
    chars[:-1] += 1  # the blank between two texts
    lines = []
    for text in texts:
        filled = [line for line in text.split(b"\n") if line.strip(BLANKS)] if b"\n" in text else []
        lines.append(len(filled) - len(set(filled)))
    size, text_of = 5, words.text_of()
    found = windows(words.hashes(), size)
    start = np.flatnonzero(text_of[:len(found)] == text_of[size - 1:]) if len(found) else np.zeros(0, int)
    keys = mixed(found[start] + text_of[start].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, group, times = np.unique(keys, return_inverse=True, return_counts=True)
    again = start[times[group] > 1]
    change = np.zeros(len(words) + 1, np.int32)
    np.add.at(change, again, 1)
    np.add.at(change, again + size, -1)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(change[:-1]) > 0)])
    return [words.counts, chars, per_text(b"#*$%&|<>"), np.array(lines, np.int64),
            covered[words.first[1:]] - covered[words.first[:-1]]]


def apply_quality_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, fewest_words: int = 10,
                        most_repeated: int = 20, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """All columns of ``docs`` in ``document``, measures of its ``text`` in ``measures``, and the verdict.

    ``base_failed``: the text has under ``fewest_words`` words, or more than
    ``most_repeated`` percent of them lie in five-word windows found twice or more in it.
    Such a document is rejected without a look at ``rules``; ``failed`` is then null.
    Otherwise ``failed`` names the rule that rejected it, the first in the order used,
    and ``kept`` is true if none did. Null and empty texts have no words. The sample of
    ``sample_rows`` rows only decides the order of the rules.
    """
    sample = [(r[0] or "").encode() for r in docs.select(F.substring("text", 1, 20_000)).limit(sample_rows).collect()]
    order = order_rules(sample, rules)
    out = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("document"), "text")
    schema = StructType([out.schema["document"], *StructType.fromDDL(
        f"measures struct<{MEASURES.replace(' long', ': long')}>, base_failed boolean, failed string, kept boolean")])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [m.split()[0] for m in MEASURES.split(", ")]
        for batch in batches:
            for part, texts in text_slices(batch):
                measures = measure(texts)
                poor = (measures[0] < fewest_words) | (100 * measures[4] > most_repeated * measures[0])
                failed: list[str | None] = []
                for text, rejected in zip(texts, poor):
                    words = [] if rejected else text.split()
                    failed.append(None if rejected else next((rules[i].name for i in order if rules[i].fails(text, words)), None))
                kept = ~poor & np.array([f is None for f in failed], bool)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.StructArray.from_arrays([pa.array(m, pa.int64()) for m in measures], names),
                     pa.array(poor), pa.array(failed, pa.string()), pa.array(kept)],
                    ["document", "measures", "base_failed", "failed", "kept"])

    return out.mapInArrow(judge, schema)
