"""Packing documents into training sequences of a fixed number of tokens.

Documents keep their order. Where one sequence ends and the next begins is
chosen by dynamic programming over the ends of documents and sentences: the
total of padding and of penalties for cutting a document is minimal. Every such
end is considered. The best predecessor of a cut is found by binary search.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from souk.llm.tokens import encoder, tokenizer_content
from souk.llm.words import text_slices

# Penalties, in tokens of padding, for ending a sequence elsewhere than at a document's end.
SENTENCE_CUT = 1
WORD_CUT = 4
# A sequence shorter than the rest must save this much padding.
SHORT_SEQUENCE = 8

# Tokens packed at a time.
BLOCK_TOKENS = 1 << 20

SCHEMA = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, "
          "offset long, ids binary")


def sentence_ends(vocabulary: dict[str, int]) -> np.ndarray:
    """For each token id, whether a sentence can end with it."""
    ends = np.zeros(max(vocabulary.values()) + 1, bool)
    ends[[i for token, i in vocabulary.items() if token.removesuffix("</w>")[-1:] in {".", "!", "?", "Ċ"}]] = True
    return ends


def allowed_cuts(doc_ends: np.ndarray, ends_sentence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ends of all documents and sentences, and the penalty for ending a sequence at each."""
    cuts = np.union1d(doc_ends, np.flatnonzero(ends_sentence) + 1)
    return cuts, np.where(np.isin(cuts, doc_ends), 0, SENTENCE_CUT)


def best_cuts(cuts: list[int], penalty: list[int], size: int) -> list[int]:
    """Ends of the sequences with the least padding and penalties in all.

    ``cuts`` ascend, and the last one ends the final sequence. Between two chosen cuts
    lie any number of sequences, all but the last full, which end within a sentence. A
    sequence whose length is a power of two needs no padding.
    """
    place, cost, back, at = [0, *cuts], [0], [0], {0: 0}
    # From a cut at q * size + rest, the way to a later one takes a sequence more if that one's rest is larger.
    # Of the cuts so far, these are the ones that none with as large a rest undercuts; both lists ascend.
    rests, values, holders = [0], [0], [0]
    shorter = [size >> k for k in range(1, 5)]
    for j in range(1, len(place)):
        end = place[j]
        full, rest = divmod(end, size)
        p = bisect_left(rests, rest)
        value, best = values[0] + size + WORD_CUT, holders[0]
        if p < len(rests) and values[p] <= value:
            value, best = values[p], holders[p]
        total = value + (full - 1) * WORD_CUT - rest
        for length in shorter:
            if end - length in at and cost[i := at[end - length]] + SHORT_SEQUENCE < total:
                best, total = i, cost[i] + SHORT_SEQUENCE
        total += penalty[j - 1]
        at[end] = j
        cost.append(total)
        back.append(best)
        value = total + rest - full * WORD_CUT
        if p == len(rests) or values[p] > value:
            last = p + (p < len(rests) and rests[p] == rest)
            while p and values[p - 1] >= value:
                p -= 1
            rests[p:last], values[p:last], holders[p:last] = [rest], [value], [j]
    chosen, j = [], len(place) - 1
    while j:
        start, end, j = place[back[j]], place[j], back[j]
        chosen += [end, *reversed(range(start + size, end, size))]
    return chosen[::-1]


def split_last(chosen: list[int], size: int) -> list[int]:
    """Divide the last sequence into powers of two where that saves padding."""
    start = chosen[-2] if len(chosen) > 1 else 0
    length = chosen[-1] - start
    parts = [1 << k for k in range(length.bit_length() - 1, -1, -1) if length >> k & 1]
    if size - length <= SHORT_SEQUENCE * (len(parts) - 1):
        return chosen
    return [*chosen[:-1], *(start + np.cumsum(parts)).tolist()]


def packed_block(doc_ids: list, tokens: list[np.ndarray], ends: np.ndarray, size: int,
                 first_sequence: int) -> tuple[pa.RecordBatch, int]:
    """Pieces of one block of documents, and the number of sequences they fill."""
    ids = np.concatenate(tokens)
    doc_ends = np.cumsum([len(t) for t in tokens])
    doc_starts = doc_ends - [len(t) for t in tokens]
    cuts, penalty = allowed_cuts(doc_ends, ends[ids])
    sequence_ends = np.array(split_last(best_cuts(cuts.tolist(), penalty.tolist(), size), size))
    edges = np.union1d(np.union1d(sequence_ends, doc_ends), [0])
    start, length = edges[:-1], np.diff(edges)
    doc = np.searchsorted(doc_ends, start, "right")
    sequence = np.searchsorted(sequence_ends, start, "right")
    sequence_start = np.concatenate([[0], sequence_ends])[sequence]
    payload = pa.Array.from_buffers(pa.binary(), len(start), [
        None, pa.py_buffer((edges * 4).astype(np.int32)), pa.py_buffer(ids.astype("<u4", copy=False))])
    columns = [pa.array(doc_ids, pa.int64()).take(pa.array(doc)), start - doc_starts[doc], length,
               (doc_ends - doc_starts)[doc], first_sequence + sequence, start - sequence_start, payload]
    return pa.RecordBatch.from_arrays(
        [c if isinstance(c, pa.Array) else pa.array(c, pa.int64()) for c in columns],
        ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]), len(sequence_ends)


def pack_documents(docs: DataFrame, tokenizer_path: str, sequence_length: int = 1024,
                   end_id: int = 0) -> DataFrame:
    """Pack every document of ``docs`` (doc_id, text) into sequences of ``sequence_length`` tokens.

    A document is its text's token ids and ``end_id``. One row per piece of a
    document within a sequence: ``doc_id``, ``start`` (tokens of the document
    before the piece), ``length``, ``doc_tokens``, ``sequence_id``, ``offset``
    (place in the sequence, without gaps from 0) and ``ids`` (little-endian
    unsigned 32-bit). A sequence is meant to be padded to ``sequence_length``
    unless its length is a power of two.

    Partitions are packed on their own in the order of their rows, so nothing is
    shuffled. A null or empty text is a document of the end id alone; repeated rows
    and null ids are packed like any other; no rows give no pieces. Other columns
    are ignored.
    """
    content = docs.sparkSession.sparkContext.broadcast(tokenizer_content(tokenizer_path))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(content.value)
        ends = sentence_ends(encode.tokenizer.get_vocab())
        sequence = TaskContext.get().partitionId() << 36
        doc_ids, tokens, held = [], [], 0
        for batch in batches:
            for part, texts in text_slices(batch):
                found = encode.encode([t.decode() for t in texts])
                doc_ids += part.column(0).to_pylist()
                tokens += [np.append(ids, np.uint32(end_id)) for ids in found]
                held += sum(len(ids) + 1 for ids in found)
                if held >= BLOCK_TOKENS:
                    rows, used = packed_block(doc_ids, tokens, ends, sequence_length, sequence)
                    yield rows
                    doc_ids, tokens, held, sequence = [], [], 0, sequence + used
        if tokens:
            yield packed_block(doc_ids, tokens, ends, sequence_length, sequence)[0]

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(pack, SCHEMA)
