"""Finding and removing benchmark passages in training documents.

Every window of consecutive benchmark words becomes a 64-bit hash. The hashes are
broadcast, in groups of bounded size, and the windows of every document looked up
in them; words are compared before a hit counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from souk.llm.words import LOWER, find_words, inside_text, text_slices, windows

# Most benchmark text (characters) that is broadcast at a time; more is looked up in further passes.
GROUP_CHARS = 16 << 20

FOUND = "n_words long, spans array<struct<start: int, stop: int>>, items array<string>"


@dataclass(frozen=True)
class BenchmarkWindows:
    """Windows of benchmark items by length: sorted hashes, a place of each, and the items that hold it."""

    data: bytes
    #: per window length: hashes, byte range in ``data``, first entry in ``items``, items
    by_length: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]
    names: list[str]


def benchmark_windows(names: list[str], texts: list[bytes], size: int) -> BenchmarkWindows:
    """Windows of ``size`` words of every text; a shorter text is one window, one without words none."""
    words = find_words([t.translate(LOWER) for t in texts], alnum=True)
    # Words joined by single blanks, so that equal windows are equal bytes.
    data = b" ".join(words.between(0, len(words)))
    place = np.concatenate([[0], np.cumsum(words.end - words.start + 1)])
    hashes, counts, by_length = words.hashes(), words.counts, {}
    for length in sorted({size, *counts[(counts > 0) & (counts < size)].tolist()}):
        whole = np.repeat(counts == length if length < size else counts >= size, counts)
        starts = inside_text(words.first, length)
        starts = starts[whole[starts]]
        if not len(starts):
            continue
        found = windows(hashes, length)[starts]
        item = np.searchsorted(words.first, starts, "right") - 1
        order = np.lexsort((item, found))
        found, item, starts = found[order], item[order], starts[order]
        fresh = np.concatenate([[True], (found[1:] != found[:-1]) | (item[1:] != item[:-1])])
        found, item, starts = found[fresh], item[fresh], starts[fresh]
        first = np.flatnonzero(np.concatenate([[True], found[1:] != found[:-1]]))
        at = starts[first]
        by_length[length] = (found[first], np.stack([place[at], place[at + length] - 1], 1),
                             np.append(first, len(found)), item)
    return BenchmarkWindows(data, by_length, names)


def _merged(spans: np.ndarray) -> list[tuple[int, int]]:
    """Spans (sorted by start) with those that touch or overlap joined."""
    if not len(spans):
        return []
    reach = np.maximum.accumulate(spans[:, 1])
    cut = np.flatnonzero(np.concatenate([[True], spans[1:, 0] > reach[:-1]]))
    return list(zip(spans[cut, 0].tolist(), reach[np.append(cut[1:], len(spans)) - 1].tolist()))


def find_passages(texts: list[bytes], known: BenchmarkWindows) -> list[dict]:
    """Words, spans of words inside benchmark windows, and items met, of every text."""
    words = find_words([t.translate(LOWER) for t in texts], alnum=True)
    hashes, spans, items = words.hashes(), [], []
    for length, (found, where, first, item) in known.by_length.items():
        at = windows(hashes, length)
        near = np.minimum(np.searchsorted(found, at), len(found) - 1)
        hits = np.flatnonzero(found[near] == at)
        text = np.searchsorted(words.first, hits, "right") - 1
        hits, text = (x[hits + length <= words.first[text + 1]] for x in (hits, text))
        for hit, t, n in zip(hits.tolist(), text.tolist(), near[hits].tolist()):
            if b" ".join(words.between(hit, hit + length)) == known.data[where[n, 0]:where[n, 1]]:
                spans.append((t, hit - words.first[t], hit - words.first[t] + length))
                items.append((t, n, length))
    found_spans = np.array(spans, np.int64).reshape(-1, 3)
    found_spans = found_spans[np.lexsort((found_spans[:, 1], found_spans[:, 0]))]
    edges = np.searchsorted(found_spans[:, 0], np.arange(len(texts) + 1))
    names: list[set[str]] = [set() for _ in texts]
    for t, n, length in set(items):
        _, _, first, item = known.by_length[length]
        names[t].update(known.names[i] for i in item[first[n]:first[n + 1]].tolist())
    return [{"n_words": int(count), "spans": [{"start": s, "stop": e} for s, e in _merged(found_spans[a:b, 1:])],
             "items": sorted(own)} for count, a, b, own in zip(words.counts, edges[:-1], edges[1:], names)]


def _joined(old: dict | None, new: dict) -> dict:
    """What two groups of benchmark items show of one text."""
    if old is None:
        return new
    spans = np.array(sorted((s["start"], s["stop"]) for s in old["spans"] + new["spans"]), np.int64).reshape(-1, 2)
    return {"n_words": new["n_words"], "spans": [{"start": s, "stop": e} for s, e in _merged(spans)],
            "items": sorted({*old["items"], *new["items"]})}


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10,
                            group_chars: int = GROUP_CHARS) -> DataFrame:
    """All columns of ``docs`` in ``document`` and what its text shares with ``benchmark`` in ``found``.

    A word is a run of digits, letters (A-Z lower-cased) and non-ASCII characters.
    ``found`` has ``n_words``, ``spans`` of words (start, stop exclusive, apart from
    each other) that lie in any occurrence of ``window`` consecutive words of an
    item (item_id, text), and ``items``, the sorted ids of the items with such an
    occurrence. An item of fewer words is one window; one without words (null,
    empty) is never met. A null or empty text has no words. Repeated items and
    rows are handled like any other.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("item_id is not null and text is not null")
    chars = items.agg(F.coalesce(F.sum(F.length("text") + 1), F.lit(0))).first()[0]
    groups = max(1, -(-chars // group_chars))
    whole = StructType.fromDDL(FOUND)
    out = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("document"),
                      F.col("text").alias("text"), F.lit(None).cast(whole).alias("found"))
    schema = out.schema
    for group in range(groups):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == group).collect()
        known = spark.sparkContext.broadcast(benchmark_windows(
            [r["item_id"] for r in rows], [r["text"].encode() for r in rows], window))

        def look(batches: Iterator[pa.RecordBatch], known=known) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part, texts in text_slices(batch):
                    found = map(_joined, part.column(2).to_pylist(), find_passages(texts, known.value))
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0), part.column(1), pa.array(found, part.schema.field(2).type)],
                        ["document", "text", "found"])

        out = out.mapInArrow(look, schema)
    return out.drop("text")


def without_word_spans(text: str, spans: list) -> str:
    """``text`` without the words of ``spans`` and what stands between them."""
    data = text.encode()
    words = find_words([data.translate(LOWER)], alnum=True)
    kept, at = [], 0
    for span in spans:
        kept.append(data[at:words.start[span["start"]]])
        at = words.end[span["stop"] - 1]
    return b"".join([*kept, data[at:]]).decode()


def remove_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10,
                              most_found: float = 0.5) -> DataFrame:
    """``docs`` without the benchmark passages in ``text``; other texts and all columns stay as they are.

    A document of which more than the share ``most_found`` of its words is benchmark
    text is left out altogether.
    """
    found = find_benchmark_passages(docs, benchmark, window)
    hits = F.aggregate("found.spans", F.lit(0), lambda total, s: total + s["stop"] - s["start"])
    left = found.where(hits <= F.lit(most_found) * F.col("found.n_words"))
    cut = F.udf(without_word_spans, "string", useArrow=True)
    text = F.when(F.size("found.spans") == 0, F.col("document.text")).otherwise(
        cut(F.when(F.size("found.spans") > 0, F.col("document.text")).otherwise(""), "found.spans"))
    return left.select(F.col("document").withField("text", text).alias("document")).select("document.*")
