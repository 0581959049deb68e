"""Token ids of a corpus in files that training reads by document number or id.

The files are a Parquet table, so they lie wherever Spark can write and appear all at
once. A row is a block of whole documents in ascending order of id:

* ``part``, ``block``: order of the blocks
* ``docs``, ``tokens``: documents in the block, and token ids of all of them
* ``missing``, ``least_id``: documents without id (the first ones), and the least id
* ``id_gaps``: Elias-Fano coded ids, less ``least_id``
* ``ends``: Elias-Fano coded end of each document in ``ids``
* ``ids``: all token ids in a row, little-endian, ``width`` bytes each
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from souk.llm import elias_fano
from souk.llm.tokens import encoder, tokenizer_content
from souk.llm.words import text_slices

BLOCK_TOKENS = 1 << 20

SCHEMA = ("part int, block int, docs int, tokens long, missing int, least_id long, width int, "
          "id_gaps binary, ends binary, ids binary")


def _block(part: int, number: int, doc_ids: list[int | None], tokens: list[np.ndarray], width: int) -> pa.RecordBatch:
    known = np.array([i for i in doc_ids if i is not None], np.int64)
    least = int(known[0]) if len(known) else 0
    ends = np.cumsum([len(t) for t in tokens])
    row = {"part": part, "block": number, "docs": len(doc_ids), "tokens": int(ends[-1]), "missing": len(doc_ids) - len(known),
           "least_id": least, "width": width, "id_gaps": elias_fano.encode(known.view(np.uint64) - np.uint64(least % (1 << 64))),
           "ends": elias_fano.encode(ends), "ids": np.concatenate(tokens).astype(f"<u{width}").tobytes()}
    kinds = {"part": pa.int32(), "block": pa.int32(), "docs": pa.int32(), "missing": pa.int32(), "width": pa.int32()}
    return pa.RecordBatch.from_arrays([pa.array([v], kinds.get(k)) for k, v in row.items()], list(row))


def write_token_files(docs: DataFrame, location: str, tokenizer_path: str, end_id: int) -> None:
    """Write the token ids of every document of ``docs`` (doc_id, text), each closed by ``end_id``.

    ``location`` must not exist. A null or empty text is the end id alone. Documents
    without id come first; those that share one keep the order of their rows.
    """
    content = docs.sparkSession.sparkContext.broadcast(tokenizer_content(tokenizer_path))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, number = encoder(content.value), TaskContext.get().partitionId(), 0
        width = 2 if encode.tokenizer.get_vocab_size() <= 1 << 16 and end_id < 1 << 16 else 4
        doc_ids, tokens, held = [], [], 0
        for batch in batches:
            for rows, texts in text_slices(batch):
                found = [np.append(ids, np.uint32(end_id)) for ids in encode.encode([t.decode() for t in texts])]
                doc_ids += rows.column(0).to_pylist()
                tokens += found
                held += sum(map(len, found))
                if held >= BLOCK_TOKENS:
                    yield _block(part, number, doc_ids, tokens, width)
                    doc_ids, tokens, held, number = [], [], 0, number + 1
        if tokens:
            yield _block(part, number, doc_ids, tokens, width)

    # The row's own number divides documents that share an id.
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.monotonically_increasing_id().alias("row"))
    (rows.repartitionByRange("doc_id", "row").sortWithinPartitions("doc_id", "row").select("doc_id", "text")
     .mapInArrow(write, SCHEMA).write.option("compression", "zstd").parquet(location))


def document_tokens(block: dict, n: int) -> np.ndarray:
    """Token ids of the ``n``-th document of a block (a row of the files)."""
    ends = elias_fano.Numbers(block["ends"])
    start = ends[n - 1] if n else 0
    return np.frombuffer(block["ids"], f"<u{block['width']}", ends[n] - start, start * block["width"])


def read_token_files(spark: SparkSession, location: str) -> DataFrame:
    """Every document of the files: ``doc_id``, ``start`` (token ids of all documents before it), ``n_tokens``, ``ids``.

    ``ids`` is little-endian with 32 bits per id.
    """
    blocks = spark.read.parquet(location)
    # Tokens before each part, and before each block within its part.
    parts = blocks.groupBy("part").agg(F.sum("tokens").alias("part_tokens"))
    before = F.coalesce(F.sum("part_tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    earlier = F.coalesce(F.sum("tokens").over(
        Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = (blocks.select("part", "block", "tokens").withColumn("earlier", earlier)
              .join(parts.select("part", before.alias("before")), "part")
              .select("part", "block", (F.col("before") + F.col("earlier")).alias("block_start")))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                block = batch.slice(i, 1).to_pylist()[0]
                ends = elias_fano.Numbers(block["ends"]).all()
                ids = np.frombuffer(block["ids"], f"<u{block['width']}").astype("<u4")
                doc_ids = [None] * block["missing"] + (elias_fano.Numbers(block["id_gaps"]).all() + block["least_id"]).tolist()
                starts = np.concatenate([[0], ends[:-1]])
                payload = pa.Array.from_buffers(pa.binary(), len(ends), [
                    None, pa.py_buffer(np.concatenate([[0], ends * 4]).astype(np.int32)), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, pa.int64()), pa.array(starts + block["block_start"]), pa.array(ends - starts), payload],
                    ["doc_id", "start", "n_tokens", "ids"])

    return (blocks.join(starts, ["part", "block"]).drop("part", "block", "docs", "tokens")
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary"))
