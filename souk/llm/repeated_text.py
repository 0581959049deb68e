"""Removing passages that occur more than once in a corpus.

Every window of ``length`` words has one anchor, the window's shorter word sequence
with the least hash, so equal windows have equal anchors. Occurrences of an anchor
meet in one task twice. First only short marks of their windows are sent, which
leaves the windows that may be repeated. Of these, the words themselves are sent and
compared, and a window whose words also start earlier is repeated.

Word sequences that are frequent everywhere come last as anchors, which keeps groups
small, and a repetition within one slice of the corpus is settled where it is read.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.llm.words import find_words, inside_text, mixed, text_slices, windows

# Text (bytes) read at a time, and text whose windows one task compares. A slice of that
# size has under 65536 texts long enough for a window, which their 16-bit numbers need.
READ_BYTES = 2 << 20
TASK_BYTES = 24 << 20
# Word sequences that are frequent in a slice are counted, and the most frequent of all avoided as anchors.
FREQUENT_IN_SLICE = 12
MOST_AVOIDED = 100_000

_NO_ID = -(1 << 63)

WINDOWS = "task int, ids binary, tags binary, runs binary, anchors binary, marks binary, known binary"
PASSAGES = "anchor long, id_key long, text_key long, start int, count int, words binary"
REPEATED = "id_key long, text_key long, start long, count long"
RUN = np.dtype([("doc", "<u2"), ("start", "<i4"), ("count", "<u2")])
# Marks only tell apart windows with one anchor, and the words of those that agree are compared.
MARK = np.dtype("<u2")
ANCHOR = np.dtype("<u4")


def least_within(values: np.ndarray, n: int) -> np.ndarray:
    """Position of the first least entry among each ``n`` consecutive ones."""
    total = len(values) - n + 1
    best, length, block, size = np.arange(total), 0, np.arange(len(values)), 1
    while True:
        if n & size:
            other = block[length:length + total]
            best = np.where(values[other] < values[best], other, best) if length else other
            length += size
        if length == n:
            return best
        a, b = block[:-size], block[size:]
        block = np.where(values[b] < values[a], b, a)
        size *= 2


def _runs(breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First index and length of each run, given where a new one begins."""
    first = np.flatnonzero(breaks)
    return first, np.diff(np.append(first, len(breaks)))


def by_byte(values: np.ndarray) -> bytes:
    """All first bytes of ``values``, then all second ones and so on, which compress better."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def from_bytes(data: bytes, kind: np.dtype) -> np.ndarray:
    """The values that ``by_byte`` made ``data`` of."""
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(kind.itemsize, -1).T).view(kind).ravel()


def anchors(hashes: np.ndarray, length: int, seed: int, avoided: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all sequences of ``seed`` words, and which of them is the anchor of each window."""
    seeds = windows(hashes, seed)
    rank = seeds >> np.uint64(1) | np.isin(seeds, avoided).astype(np.uint64) << np.uint64(63)
    return seeds, least_within(rank, length - seed + 1)


def slice_windows(ids: np.ndarray, tags: np.ndarray, texts: list[bytes], length: int, seed: int,
                  avoided: np.ndarray, tasks: int) -> Iterator[tuple]:
    """The windows of a slice's texts for each task, with those that are there more than once as ``known``."""
    order = np.lexsort((tags, ids))
    # Equal rows are one document and share what is removed.
    fresh = np.concatenate([[True], (ids[order][1:] != ids[order][:-1]) | (tags[order][1:] != tags[order][:-1])])
    order = order[fresh]
    ids, tags, words = ids[order], tags[order], find_words([texts[i] for i in order])
    start = inside_text(words.first, length)
    if not len(start):
        return
    hashes = words.hashes()
    whole = windows(hashes, length)[start]
    seeds, anchor = anchors(hashes, length, seed, avoided)
    anchor = anchor[start]
    doc = np.searchsorted(words.first, start, "right") - 1
    start = start - words.first[doc]
    new = np.zeros(len(whole), bool)
    _, earliest, group, times = np.unique(whole, return_index=True, return_inverse=True, return_counts=True)
    new[earliest] = True

    def runs(chosen: np.ndarray, apart: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Neighbouring chosen windows of one document (and equal ``apart``)."""
        d, s, a = doc[chosen], start[chosen], apart[chosen]
        first, count = _runs(np.concatenate([[True], (d[1:] != d[:-1]) | (s[1:] != s[:-1] + 1) | (a[1:] != a[:-1])]))
        return first, count, s[first]

    chosen = np.flatnonzero(new)
    first, count, run_start = runs(chosen, anchor)
    run_anchor, run_doc = seeds[anchor[chosen[first]]], doc[chosen[first]]
    task = (mixed(run_anchor) % np.uint64(tasks)).astype(np.int64)
    marks = (whole[chosen] >> np.uint64(48)).astype(MARK)

    again = np.flatnonzero(times[group] > 1)
    if len(again):
        known_first, known_count, known_start = runs(again, np.zeros(len(whole), bool))
        known_doc = doc[again[known_first]]
    else:
        known_doc = known_count = known_start = again
    by_task, known_task = np.argsort(task, kind="stable"), known_doc % tasks
    edges = np.searchsorted(task[by_task], np.arange(tasks + 1))
    for number in range(tasks):
        own, known = by_task[edges[number]:edges[number + 1]], np.flatnonzero(known_task == number)
        if not len(own) and not len(known):
            continue
        docs, place = np.unique(np.concatenate([run_doc[own], known_doc[known]]), return_inverse=True)
        rows = [np.zeros(len(x), RUN) for x in (own, known)]
        for row, d, s, c in zip(rows, (place[:len(own)], place[len(own):]), (run_start[own], known_start[known]),
                                (count[own], np.minimum(known_count[known], 65535))):
            row["doc"], row["start"], row["count"] = d, s, c
        # A longer known run than fits is continued in further rows.
        longer = [(p, s + done, min(c - done, 65535)) for p, s, c in
                  zip(place[len(own):].tolist(), known_start[known].tolist(), known_count[known].tolist())
                  for done in range(65535, c, 65535)]
        inside = np.repeat(first[own], count[own]) + np.arange(count[own].sum()) - np.repeat(
            np.cumsum(count[own]) - count[own], count[own])
        yield (number, by_byte(ids[docs]), tags[docs].tobytes(), by_byte(rows[0]), run_anchor[own].astype(ANCHOR).tobytes(),
               marks[inside].tobytes(), by_byte(np.concatenate([rows[1], np.array(longer, RUN)])))


def similar_windows(rows: list[dict]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Id, tag, start and count of the runs of windows that share their mark, from all slices' rows of a task."""
    ids, tags, runs, known, offset = [], [], [], [], 0
    for row in rows:
        own = from_bytes(row["ids"], np.dtype(np.int64))
        ids.append(own)
        tags.append(np.frombuffer(row["tags"], np.int64))
        for name, to in (("runs", runs), ("known", known)):
            part = from_bytes(row[name], RUN)
            to.append((part["doc"].astype(np.int64) + offset, part["start"].astype(np.int64), part["count"].astype(np.int64)))
        offset += len(own)
    ids, tags = np.concatenate(ids), np.concatenate(tags)
    doc, start, count = (np.concatenate(x) for x in zip(*runs))
    run_anchors = np.frombuffer(b"".join(r["anchors"] for r in rows), ANCHOR).astype(np.uint64)
    marks = np.frombuffer(b"".join(r["marks"] for r in rows), MARK)
    keys = np.repeat(run_anchors << np.uint64(16), count) | marks
    window = np.repeat(start - (np.cumsum(count) - count), count) + np.arange(len(keys))
    run = np.repeat(np.arange(len(count)), count)
    by_key = np.argsort(keys, kind="stable")
    group, size = _runs(np.concatenate([[True], keys[by_key][1:] != keys[by_key][:-1]])) if len(keys) else (by_key, by_key)
    again = np.sort(by_key[np.repeat(size > 1, size)]) if len(keys) else by_key
    d, s = run[again], window[again]
    first, length = _runs(np.concatenate([[True], (d[1:] != d[:-1]) | (s[1:] != s[:-1] + 1)])) if len(again) else (again, again)
    doc = np.concatenate([doc[d[first]], *(k[0] for k in known)])
    return (ids[doc], tags[doc], np.concatenate([s[first], *(k[1] for k in known)]),
            np.concatenate([length, *(k[2] for k in known)]))


def compared(text: bytes, edges: list[int], length: int, doc: tuple[int, int], start: int, seen: dict) -> list[tuple[bool, int, int]]:
    """Runs of windows of a document's ``text``: whether they also stand elsewhere in ``seen``, start and count.

    Words are joined by blanks and begin at ``edges``, the last of which is where another one
    would; the first is number ``start`` of the document. ``seen`` has the place where each
    window was met first.
    """
    runs, last = [], None
    for at, (a, b) in enumerate(zip(edges, edges[length:]), start):
        here = (doc, at)
        repeated = seen.setdefault(text[a:b - 1], here) != here
        if repeated != last:
            runs.append((repeated, at))
            last = repeated
    stops = [at for _, at in runs[1:]] + [start + len(edges) - length]
    return [(repeated, at, stop - at) for (repeated, at), stop in zip(runs, stops)]


def slice_passages(ids: list[int], tags: list[int], texts: list[bytes], runs: list[list[dict]], length: int, seed: int,
                   avoided: np.ndarray) -> Iterator[tuple]:
    """The words of the windows in ``runs`` by anchor; those that also stand earlier in the slice come without words."""
    order = sorted(range(len(ids)), key=lambda i: (ids[i], tags[i]))
    words, seen = find_words([texts[i] for i in order]), {}
    seeds, anchor = anchors(words.hashes(), length, seed, avoided)
    for t, i in enumerate(order):
        first = int(words.first[t])
        chosen = np.unique(np.concatenate([np.arange(r["start"], r["start"] + r["count"]) for r in runs[i]]))
        own = anchor[first + chosen]
        begin, count = _runs(np.concatenate([[True], (chosen[1:] != chosen[:-1] + 1) | (own[1:] != own[:-1])]))
        end = int(words.first[t + 1])
        text = b" ".join(words.between(first, end))
        edges = np.cumsum(np.append(0, words.end[first:end] - words.start[first:end] + 1)).tolist()
        doc = ids[i], tags[i]
        for at, n, key in zip(chosen[begin].tolist(), count.tolist(), seeds[own[begin]].view(np.int64).tolist()):
            for repeated, start, size in compared(text, edges[at:at + n + length], length, doc, at, seen):
                if repeated:
                    yield ids[i] ^ tags[i], *doc, start, size, None
                else:
                    yield key, *doc, start, size, text[edges[start]:edges[start + size + length - 1] - 1]


def frequent_sequences(docs: DataFrame, seed: int, most: int = MOST_AVOIDED) -> np.ndarray:
    """Sorted hashes of the ``most`` sequences of ``seed`` words that are most frequent over all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in text_slices(batch, limit=READ_BYTES):
                words = find_words(texts)
                found, times = np.unique(windows(words.hashes(), seed), return_counts=True)
                often = times >= FREQUENT_IN_SLICE
                yield pa.RecordBatch.from_arrays([pa.array(found[often].view(np.int64)), pa.array(times[often])],
                                                 ["sequence", "times"])

    rows = (docs.select("text").mapInArrow(count, "sequence long, times long").groupBy("sequence")
            .agg(F.sum("times").alias("times")).orderBy(F.desc("times"), "sequence").limit(most).collect())
    return np.sort(np.array([r["sequence"] for r in rows], np.int64).view(np.uint64))


def row_keys() -> list[Column]:
    """Two numbers that tell a document (doc_id, text) from all others, and order documents by id."""
    return [F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("id_key"), F.xxhash64("text").alias("text_key")]


def keyed(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "text", *row_keys())


def repeated_passages(docs: DataFrame, length: int = 20, seed: int = 8) -> DataFrame:
    """Runs of repeated windows of each document, as ``id_key, text_key, starts, counts``."""
    avoided = docs.sparkSession.sparkContext.broadcast(frequent_sequences(docs, seed))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // TASK_BYTES))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_slices(batch, limit=READ_BYTES):
                rows = list(slice_windows(part.column(0).to_numpy(), part.column(1).to_numpy(), texts, length, seed,
                                          avoided.value, tasks))
                names = [f.split()[0] for f in WINDOWS.split(", ")]
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x, pa.binary() if i else pa.int32()) for i, x in enumerate(zip(*rows))], names)

    def compare_marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in batch.to_pylist()]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in similar_windows(rows)],
                                             ["id_key", "text_key", "start", "count"])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary()]
        for batch in batches:
            for part, texts in text_slices(batch, limit=READ_BYTES):
                ids, tags, runs = (part[name].to_pylist() for name in ("id_key", "text_key", "runs"))
                rows = slice_passages(ids, tags, texts, runs, length, seed, avoided.value)
                yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)],
                                                 [f.split()[0] for f in PASSAGES.split(", ")])

    def compare_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, seen = None, {}
        for batch in batches:
            found = []
            for key, doc, tag, start, count, passage in zip(*(c.to_pylist() for c in batch.columns)):
                if passage is None:
                    found.append((doc, tag, start, count))
                    continue
                if key != anchor:
                    anchor, seen = key, {}
                edges = [0, *(blank.end() for blank in re.finditer(b" ", passage)), len(passage) + 1]
                found += [(doc, tag, s, n) for repeated, s, n in compared(passage, edges, length, (doc, tag), start, seen) if repeated]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)],
                                                 ["id_key", "text_key", "start", "count"])

    def by_document(found: DataFrame) -> DataFrame:
        return found.groupBy("id_key", "text_key").agg(F.collect_list(
            F.struct(F.col("start").cast("int").alias("start"), F.col("count").cast("int").alias("count"))).alias("runs"))

    similar = by_document(docs.select(*row_keys(), "text").mapInArrow(read, WINDOWS)
                          .repartitionById(tasks, F.col("task")).mapInArrow(compare_marks, REPEATED))
    # The same columns as where passages are removed, so that Spark deals out the texts once for both.
    return by_document(keyed(docs).join(similar, ["id_key", "text_key"]).mapInArrow(send, PASSAGES)
                       .repartition(tasks, "anchor").sortWithinPartitions("anchor", "id_key", "text_key", "start")
                       .mapInArrow(compare_words, REPEATED))


def remove_repeated_passages(docs: DataFrame, length: int = 20) -> DataFrame:
    """Every document without the words of passages that also start earlier.

    A word is a run of characters other than ASCII white space. A word goes if one
    of the windows of ``length`` words around it also starts earlier in the corpus:
    in a document with a smaller id, or further up in the same one. All windows are
    judged on the texts as given. Returns ``doc_id``, ``n_words``, ``n_removed``,
    ``spans`` (start, stop in words) of what is removed, and ``text``, the words that
    are left, joined by blanks.

    Null and empty texts have no words. A null id comes before all others. Rows that
    share an id but not the text are documents of their own, in the order of a hash
    of the text; equal rows are one document and get the same result each.
    """
    passages = repeated_passages(docs, length)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_slices(batch):
                words, out = find_words(texts), []
                for t, runs in enumerate(part.column(2).to_pylist()):
                    a, b = int(words.first[t]), int(words.first[t + 1])
                    change = np.zeros(b - a + 1, np.int32)
                    for run in runs or []:
                        change[run["start"]] += 1
                        change[run["start"] + run["count"] + length - 1] -= 1
                    gone = np.concatenate([[0], np.cumsum(change[:-1]) > 0, [0]]).astype(np.int8)
                    edges = np.flatnonzero(np.diff(gone)).reshape(-1, 2)
                    kept, at = [], a
                    for start, stop in edges.tolist():
                        kept += words.between(at, a + start)
                        at = a + stop
                    kept += words.between(at, b)
                    out.append((b - a, b - a - len(kept), [{"start": s, "stop": e} for s, e in edges.tolist()],
                                b" ".join(kept).decode()))
                columns = list(zip(*out))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                     pa.array(columns[2], pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))),
                     pa.array(columns[3], pa.string())], ["doc_id", "n_words", "n_removed", "spans", "text"])

    return (keyed(docs).join(passages, ["id_key", "text_key"], "left")
            .select(F.col("doc_id").cast("long").alias("doc_id"), "text", "runs")
            .mapInArrow(cut, "doc_id long, n_words long, n_removed long, "
                             "spans array<struct<start: int, stop: int>>, text string"))
