"""The corpus jobs over the tables stored as ``<path>/<table>.parquet``.

Each job applies one operator of this package to a whole table and returns one row
per document (or piece of one), with digests in place of long texts and id lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm.decontamination import find_benchmark_passages
from souk.llm.filter_audit import audit_filters
from souk.llm.language_id import identify_languages, learn_languages
from souk.llm.licenses import find_licenses
from souk.llm.packing import pack_documents
from souk.llm.personal_data import find_personal_data
from souk.llm.quality_model import fit_quality_model, score_quality
from souk.llm.quality_rules import apply_quality_rules
from souk.llm.repeated_text import remove_repeated_passages
from souk.llm.simhash import near_duplicate_groups
from souk.llm.token_files import read_token_files, write_token_files
from souk.llm.tokens import tokenizer_file
from souk.session import fresh_location

# A document with at least this chance of being good counts as good.
GOOD_FROM = 0.3


def _table(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{path.rstrip('/')}/{name}.parquet")


def _id_remainder(divisor: int) -> F.Column:
    """Remainder of a hash of the document's id, by which documents are held out of training."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def packed_sequences(spark: SparkSession, path: str) -> DataFrame:
    """Pieces of all documents in sequences of at most 1024 tokens."""
    pieces = pack_documents(_table(spark, path, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def quality_scores(spark: SparkSession, path: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labelled ones."""
    docs, held_out = _table(spark, path, "documents").select("doc_id", "text"), F.coalesce(_id_remainder(5) == 0, F.lit(False))
    model = fit_quality_model(docs, _table(spark, path, "labels").where(~held_out))
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= GOOD_FROM).cast("int").alias("predicted"))


def personal_data_spans(spark: SparkSession, path: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    base = ["email", "ip", "card", "phone"]
    of_kinds = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
    found = find_personal_data(_table(spark, path, "documents").select("doc_id", "text"))
    return found.select(
        "document.doc_id",
        *[F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in base],
        F.sha2(listed(of_kinds(*base)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"))


def near_duplicates(spark: SparkSession, path: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(_table(spark, path, "documents"), shingle=4, distance=4)


def benchmark_overlap(spark: SparkSession, path: str) -> DataFrame:
    """How much of every document is benchmark text, and of which items."""
    found = find_benchmark_passages(_table(spark, path, "documents").select("doc_id", "text"),
                                    _table(spark, path, "benchmark"))
    hits = F.aggregate("found.spans", F.lit(0), lambda total, s: total + s["stop"] - s["start"])
    return found.select(
        "document.doc_id", "found.n_words", hits.cast("long").alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"), (hits > 0).alias("contaminated"))


def repeated_text_removed(spark: SparkSession, path: str) -> DataFrame:
    """Digest of every document after passages of 20 or more words that also start earlier are removed."""
    kept = remove_repeated_passages(_table(spark, path, "documents"), length=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def token_file_index(spark: SparkSession, path: str) -> DataFrame:
    """Place, length and checksum of every document in newly written token files."""
    location = fresh_location(spark, "token_files")
    write_token_files(_table(spark, path, "documents"), location, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return read_token_files(spark, location).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def quality_verdicts(spark: SparkSession, path: str) -> DataFrame:
    """Measures of every document's text, and whether the quality rules keep it."""
    judged = apply_quality_rules(_table(spark, path, "documents").select("doc_id", "text"))
    return judged.select("document.doc_id", "measures.*", "base_failed", "kept", "failed")


def license_notices(spark: SparkSession, path: str) -> DataFrame:
    """Licence notices in every document, and the labels of all licences found."""
    found = find_licenses(_table(spark, path, "documents").select("doc_id", "text"))
    found = found.withColumn("verified", F.filter("places", lambda p: p["verified"]))
    found = found.withColumn("base", F.filter("verified", lambda p: p["base"]))
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")
    starts = F.transform("base", lambda p: p["start"].cast("long"))
    return found.select(
        "document.doc_id", "n_words", F.size("base").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels("base").alias("base_labels"), labels("verified").alias("labels"),
        F.least(F.lit(1.0), F.coalesce(F.array_max(F.transform("places", lambda p: p["share"])), F.lit(0.0))).alias("score"))


def predicted_languages(spark: SparkSession, path: str) -> DataFrame:
    """Language of every document, learned from the language column of four fifths of them."""
    docs = _table(spark, path, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(_id_remainder(5) == 0, F.lit(False))
    found = identify_languages(docs.select("doc_id", "text"), learn_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def filter_interactions(spark: SparkSession, path: str) -> DataFrame:
    """What each of five filters removes at each step of each order, per language."""
    return audit_filters(_table(spark, path, "documents"), _table(spark, path, "labels"))
