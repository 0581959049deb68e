"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the stage before it kept and returns the table
with the same columns; the last one returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm.decontamination import remove_benchmark_passages
from souk.llm.packing import pack_documents
from souk.llm.personal_data import mask_personal_data
from souk.llm.quality_model import fit_quality_model, score_quality
from souk.llm.queries import GOOD_FROM
from souk.llm.simhash import drop_near_duplicates
from souk.llm.tokens import tokenizer_file
from souk.session import fresh_location
from souk.sources.store import write_table


def _counted(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` of the texts as they are now."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = fit_quality_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_quality(docs, model).where(F.col("quality_score") >= GOOD_FROM).drop("quality_score")


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs, shingle=4, distance=4)


def unseen_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that benchmark items hold."""
    return _counted(remove_benchmark_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def anonymous_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data masked."""
    return _counted(mask_personal_data(docs))


def packed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of at most 1024 tokens."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", unseen_documents),
    ("personal data", anonymous_documents),
    ("packing", packed_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents table; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    location = fresh_location(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, sf_dir), location, f"stage_{number}")
    return docs
