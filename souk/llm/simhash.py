"""Near-duplicate documents by 64-bit fingerprints of their word shingles.

Fingerprints that differ in few bits are found with a generalised pigeonhole
rule: the bits are divided into parts, each with a threshold of its own, such that
two fingerprints within the distance agree up to the threshold in at least one
part. Bits that go together share a part, and thresholds go where they cost least.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.llm.components import connected_components
from souk.llm.words import LOWER, find_words, text_slices
from souk.session import ensure_checkpoint_dir

BITS = 64
# Fingerprints compared with each other to estimate how many candidates a part yields.
ESTIMATE_ROWS = 3000
# A group of fingerprints larger than this is compared in blocks, by several tasks.
BLOCK_ROWS = 20_000
_SMALL_GROUP = 12


def fingerprint(text: bytes, shingle: int) -> int:
    """Bitwise majority of the hashes of a text's shingles (lower-cased, joined by blanks)."""
    words = text.translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]])
    count = max(1, len(words) - shingle + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in
                       zip(starts[:count].tolist(), (ends[-count:] - 1).tolist())], "<u8")
    ones = np.zeros(BITS, np.int64)
    for at in range(0, count, 65536):
        ones += np.unpackbits(hashes[at:at + 65536].view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``fingerprint`` (longs) of every row of ``docs``; 0 for a text without words."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_slices(batch):
                found = np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(found)],
                                                 ["doc_id", "text_hash", "fingerprint"])

    return (docs.selectExpr("cast(doc_id as long) doc_id", "xxhash64(text) text_hash", "text")
            .mapInArrow(read, "doc_id long, text_hash long, fingerprint long"))


@dataclass(frozen=True)
class Part:
    """Bits compared together, and how many of them may differ."""

    bits: tuple[int, ...]
    threshold: int

    def flips(self) -> np.ndarray:
        """Every way in which up to ``threshold`` bits of the part differ."""
        return np.array([sum(1 << b for b in flipped) for n in range(self.threshold + 1)
                         for flipped in combinations(self.bits, n)], np.uint64)

    @property
    def mask(self) -> np.uint64:
        return np.uint64(sum(1 << b for b in self.bits))


def _bit_groups(sample: np.ndarray, parts: int) -> list[tuple[int, ...]]:
    """Bits in ``parts`` groups of nearly equal size, correlated bits together."""
    bits = (sample[:, None] >> np.arange(BITS, dtype=np.uint64) & np.uint64(1)).astype(float)
    bits -= bits.mean(0) if len(bits) else 0
    spread = np.sqrt((bits ** 2).sum(0)) + 1e-9
    likeness = np.abs(bits.T @ bits) / np.outer(spread, spread)
    left, groups = list(range(BITS)), []
    for n in range(parts, 0, -1):
        group = [left.pop(0)]
        while len(group) < (len(left) + len(group)) / n:
            nearest = max(left, key=lambda b: likeness[b, group].sum())
            left.remove(nearest)
            group.append(nearest)
        groups.append(tuple(sorted(group)))
    return groups


def plan_parts(sample: np.ndarray, rows: int, distance: int) -> list[Part]:
    """Parts and thresholds with the fewest probes and candidates for ``rows`` fingerprints.

    Thresholds t hold ``sum(t + 1) = distance + 1``: two fingerprints that exceed
    every part's threshold differ in more than ``distance`` bits. How many pairs
    agree up to a threshold is estimated on ``sample``; any plan finds every pair.
    """
    plans = []
    pairs = max(1, len(sample) * (len(sample) - 1) // 2)
    for count in range(2, distance + 2):
        groups = _bit_groups(sample, count)
        # cost[g][n]: group g with threshold n - 1
        cost = []
        for group in groups:
            mask = np.uint64(sum(1 << b for b in group))
            near = np.zeros(distance + 1)
            for i in range(1, len(sample)):
                differ = np.bitwise_count((sample[i:] ^ sample[:-i]) & mask)
                near += np.bincount(differ[differ <= distance], minlength=distance + 1)
            chance = np.array([comb(len(group), k) for k in range(distance + 1)]) / 2.0 ** len(group)
            share = np.cumsum(np.maximum(near / pairs, chance))
            probes = np.cumsum([comb(len(group), k) for k in range(distance + 1)])
            cost.append([0.0, *(rows * 20.0 * probes + rows * rows / 2 * share)])
        best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for group in cost:
            best = {total: min((best[total - n][0] + group[n], best[total - n][1] + [n])
                               for n in range(total + 1) if total - n in best)
                    for total in range(distance + 2)}
        total, units = best[distance + 1]
        plans.append((total, [Part(g, n - 1) for g, n in zip(groups, units) if n]))
    return min(plans, key=lambda plan: plan[0])[1]


def _forest(values: np.ndarray, distance: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect all ``values`` within ``distance`` of each other, one fewer than the linked values at most."""
    links, left, reached = [], values, []
    while len(left) or reached:
        if reached:
            value = reached.pop()
        else:
            value, left = left[0], left[1:]
        near = np.bitwise_count(left ^ value) <= distance
        if near.any():
            found, left = left[near], left[~near]
            links.append((np.full(len(found), value), found))
            reached.extend(found)
        if not len(left):
            break
    return links


def group_links(keys: np.ndarray, values: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between the values of equal (sorted) keys that connect those within ``distance``."""
    edges = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
    sizes = np.diff(edges)
    links = []
    small = np.repeat(sizes <= _SMALL_GROUP, sizes)
    for step in range(1, _SMALL_GROUP):
        if step >= len(keys):
            break
        same = (keys[step:] == keys[:-step]) & small[step:]
        if not same.any():
            break
        a, b = values[:-step][same], values[step:][same]
        near = np.bitwise_count(a ^ b) <= distance
        links.append((a[near], b[near]))
    for i in np.flatnonzero(sizes > _SMALL_GROUP):
        links += _forest(np.unique(values[edges[i]:edges[i + 1]]), distance)
    return (np.concatenate([x[0] for x in links] or [values[:0]]),
            np.concatenate([x[1] for x in links] or [values[:0]]))


def near_links(nodes: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) between distinct ``fingerprint`` values of ``nodes`` that connect all within ``distance`` bits."""
    spark = nodes.sparkSession
    rows = nodes.count()
    sample = np.array([r[0] for r in nodes.orderBy(F.xxhash64("fingerprint")).limit(ESTIMATE_ROWS).collect()],
                      np.int64).view(np.uint64)
    parts = plan_parts(sample, rows, distance)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint64)
            for number, part in enumerate(parts):
                own = values & part.mask
                for flip in part.flips():
                    # Of two values that differ in the part, only the greater probes for the other.
                    other = own ^ flip
                    ask = other <= own
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(ask.sum(), number, np.int32)), pa.array(other[ask].view(np.int64)),
                         pa.array(values[ask].view(np.int64))], ["part", "bits", "fingerprint"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = values = None
        for batch in batches:
            new = [batch.column(i).to_numpy() for i in (0, 1)]
            keys, values = (new[0], new[1]) if keys is None else (np.append(keys, new[0]), np.append(values, new[1]))
            if keys[0] == keys[-1]:
                continue
            done = np.searchsorted(keys, keys[-1])
            yield links_of(keys[:done], values[:done])
            keys, values = keys[done:], values[done:]
        if keys is not None:
            yield links_of(keys, values)

    def links_of(keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        a, b = group_links(keys, values.view(np.uint64), distance)
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    probes = nodes.select("fingerprint").mapInArrow(probe, "part int, bits long, fingerprint long")
    # Large groups are dealt out as pairs of blocks.
    large = (probes.groupBy("part", "bits").count().where(F.col("count") > BLOCK_ROWS)
             .select("part", "bits", F.ceil(F.col("count") / BLOCK_ROWS).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1))
    keyed = (probes.join(large, ["part", "bits"], "left")
             .select("part", "bits", "fingerprint", F.coalesce(own, F.lit(0)).alias("own"), other.alias("other"))
             .select(F.xxhash64("part", "bits", F.least("own", "other"), F.greatest("own", "other")).alias("key"),
                     "fingerprint"))
    return (keyed.repartition("key").sortWithinPartitions("key").mapInArrow(link, "a long, b long"))


def _grouped(docs: DataFrame, shingle: int, distance: int) -> DataFrame:
    """``fingerprints`` of ``docs`` with a ``root`` that equals within each group."""
    ensure_checkpoint_dir(docs.sparkSession)
    marked = fingerprints(docs, shingle).checkpoint()
    nodes = marked.select("fingerprint").distinct().checkpoint()
    roots = connected_components(near_links(nodes, distance))
    return (marked.join(roots, marked["fingerprint"] == roots["node"], "left")
            .select("doc_id", "text_hash", "fingerprint", F.coalesce("root", "fingerprint").alias("root")))


def near_duplicate_groups(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """Fingerprint and group of every document of ``docs`` (doc_id, text).

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``,
    the least document id that chains of fingerprints ``distance`` or fewer bits
    apart lead to. Words are runs of characters other than ASCII white space, A-Z
    lower-cased; a text of fewer than ``shingle`` words is one shingle, and one
    without words (null, empty) has fingerprint 0 and is linked like any other.
    Repeated rows stay. A null id takes part, and its group is null only where no
    document of the group has an id.
    """
    rows = _grouped(docs, shingle, distance)
    # Stored first, so that both sides of the join are shuffled for it and Spark can split a large group.
    groups = rows.groupBy("root").agg(F.min("doc_id").alias("component_id")).checkpoint()
    return rows.join(groups, "root").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """One document of each group of near duplicates, the one with the least id, with all its columns."""
    rows = _grouped(docs, shingle, distance)
    order = F.struct(F.isnull("doc_id").alias("missing"), "doc_id", "text_hash")
    kept = (rows.groupBy("root").agg(F.min(order).alias("first"))
            .select(F.coalesce("first.doc_id", F.lit(0)).alias("id_key"), F.col("first.missing").alias("missing"),
                    F.col("first.text_hash").alias("text_key")))
    keyed = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("document"),
                        F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("id_key"),
                        F.isnull("doc_id").alias("missing"), F.xxhash64("text").alias("text_key"))
    keys = ["id_key", "missing", "text_key"]
    return keyed.join(kept, keys, "left_semi").dropDuplicates(keys).select("document.*")
