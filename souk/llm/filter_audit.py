"""How document filters interact: what each removes in every order they could run in.

Five filters are audited, each named by a letter:

A  fewer than 100 words
B  under 80 % of the words are different
C  over 10 % of the characters are capitals A-Z
D  holds one of ``#$%&*|``
E  the text equals that of a document with a smaller id

Every document is reduced to the set of filters it fails. There are 32 such sets, so
the 120 orders are worked out on counts per set and not on documents.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.session import fresh_location
from souk.sources.store import write_table

FILTERS = "ABCDE"

_BLANKS = "[ \\t\\n\\x0B\\f\\r]+"


def _bits(*failed: Column) -> Column:
    """Failed filters as a number: bit i stands for filter i."""
    return sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(failed)), F.lit(0))


def own_failures(docs: DataFrame) -> DataFrame:
    """``docs`` with ``bits``, the filters A to D that its text fails."""
    text, words = F.col("text"), F.col("words")
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return (docs.withColumn("words", F.split(text, _BLANKS))
            .withColumn("words", F.filter(words, lambda word: word != ""))
            .withColumn("bits", _bits(
                F.size(words) < 100, F.size(F.array_distinct(words)) * 100 < F.size(words) * 80,
                capitals * 100 > F.length(text) * 10, text.rlike("[#$%&*|]")))
            .drop("words"))


def repeated_documents(docs: DataFrame) -> DataFrame:
    """Ids of the documents (doc_id, text) whose text a document with a smaller id also has.

    The texts that occur more than once are stored with their least id. That table holds a
    text once, however many documents share it.
    """
    hashed = docs.select("doc_id", "text", F.xxhash64("text").alias("hash"))
    shared = hashed.groupBy("hash", "text").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"))
    shared = write_table(shared.where("least < most").drop("most"),
                         fresh_location(docs.sparkSession, "filter_audit"), "shared_texts")
    earlier = shared.select(F.col("hash").alias("other_hash"), F.col("text").alias("other_text"), "least")
    return hashed.join(earlier, (F.col("hash") == F.col("other_hash")) & (F.col("text") == F.col("other_text"))
                       & (F.col("least") < F.col("doc_id")), "left_semi").select("doc_id")


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per part, set of failed filters and label: ``part, failed, good, toxic, documents``.

    ``part`` is the language, or an empty string; ``failed`` lists the filters' letters.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit("")).alias("part"))
    own = own_failures(docs).select("doc_id", "part", "bits", F.lit(1).alias("documents"))
    repeated = repeated_documents(docs).select("doc_id", F.lit(16).alias("bits"))
    marks = labels.where("doc_id is not null").select(
        "doc_id", (F.col("quality") == 1).alias("good"), (F.col("toxic") == 1).alias("toxic"))
    rows = own.unionByName(repeated, allowMissingColumns=True).unionByName(marks, allowMissingColumns=True)
    # Documents without an id have nothing to be matched by: equal ones are counted together.
    alone = F.when(F.col("doc_id").isNull(), F.struct("part", "bits"))
    each = (rows.groupBy("doc_id", alone.alias("alone"))
            .agg(F.max("part").alias("part"), F.bit_or("bits").alias("bits"), F.sum("documents").alias("documents"),
                 *[F.coalesce(F.max(c), F.lit(False)).alias(c) for c in ("good", "toxic")])
            .where("documents > 0"))
    counts = each.groupBy("part", "bits", "good", "toxic").agg(F.sum("documents").alias("documents"))
    letters = [F.when(F.col("bits").bitwiseAND(1 << i) > 0, letter) for i, letter in enumerate(FILTERS)]
    return counts.select("part", F.concat_ws("", *letters).alias("failed"), "good", "toxic", "documents")


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Effect of every filter at every step of every order, per language.

    ``docs`` has doc_id, text and lang, ``labels`` has doc_id, quality and toxic. One row
    per part, order and step: documents kept after the step, removed by it, failing its
    filter but removed before (redundant), failing no other filter (unique_fails), removed
    with quality 1 (good_lost) and with toxic 1 (toxic_lost), and the filter's removals
    summed over all orders (shapley).

    A null text is empty, a null language is the empty string. Documents with one id each
    count, with the failures of all of them; of repeated labels, 1 wins. Without documents
    there are no rows.
    """
    orders = F.array(*[F.lit("".join(order)) for order in permutations(FILTERS)])
    steps = (failure_counts(docs, labels)
             .withColumn("filter_order", F.explode(orders))
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
             .withColumn("filter", F.expr("substring(filter_order, step, 1)"))
             .withColumn("before", F.expr("translate(failed, substring(filter_order, step, 5), '') != ''"))
             .withColumn("fails", F.expr("contains(failed, filter)")))
    gone, removed = F.col("before"), F.col("fails") & ~F.col("before")
    count = lambda condition: F.sum(F.when(condition, F.col("documents")).otherwise(0))
    table = steps.groupBy("part", "filter_order", "step", "filter").agg(
        count(~gone & ~F.col("fails")).alias("kept"), count(removed).alias("removed"),
        count(gone & F.col("fails")).alias("redundant"), count(F.col("failed") == F.col("filter")).alias("unique_fails"),
        count(removed & F.col("good")).alias("good_lost"), count(removed & F.col("toxic")).alias("toxic_lost"))
    over_orders = table.groupBy("part", "filter").agg(F.sum("removed").alias("shapley"))
    return table.join(over_orders, ["part", "filter"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
