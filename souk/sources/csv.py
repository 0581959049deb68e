"""Typed loading of headed, comma-separated catalogue files (CRLF or LF lines).

Values may be quoted; within quotes commas, doubled quotes, backslashes and line
breaks belong to the value. An empty field is null, a quoted empty one is empty text.

``read_csv`` gives the lines that fit the table's columns and sets the others
aside. ``load_csv`` also applies the table's column rules
(``souk.operators.integrity.ROW_RULES``) plus its not-null columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from souk.operators.integrity import check_rows, table_rules
from souk.sources.tables import SCHEMAS
from souk.sources.uploads import MONEY

CORRUPT = "_corrupt_record"

# A value may span lines, so a file is read by one task; large tables come as many files.
CSV_FORMAT = {"header": "true", "multiLine": "true", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
              "ignoreTrailingWhiteSpace": "false"}
# Stands for an empty field while reading, since Spark would take quoted empty text for null as well.
_NO_VALUE = "\ue000no value\ue000"

_PATTERNS = {T.DecimalType: MONEY, T.LongType: r"^[+-]?[0-9]+\z", T.IntegerType: r"^[+-]?[0-9]+\z"}


def read_csv(spark: SparkSession, table: str, path: str) -> tuple[DataFrame, DataFrame]:
    """Read ``path`` as rows of ``table``; returns ``(rows, misfits)``.

    ``misfits`` has the whole ``line`` of every row with a wrong number of fields, text in a
    number's place, or a number that its column can't hold exactly.
    """
    schema = SCHEMAS[table]
    text = T.StructType([T.StructField(name, T.StringType()) for name in [*schema.names, CORRUPT]])
    raw = (spark.read.schema(text).options(**CSV_FORMAT, mode="PERMISSIVE", columnNameOfCorruptRecord=CORRUPT,
                                           enforceSchema="false", nullValue=_NO_VALUE).csv(path))
    fits = F.col(CORRUPT).isNull()
    columns = []
    for f in schema.fields:
        value = F.col(f.name)
        if pattern := _PATTERNS.get(type(f.dataType)):
            value = F.trim(f.name).try_cast(f.dataType)
            fits = fits & (F.col(f.name).isNull() | (F.trim(f.name).rlike(pattern) & value.isNotNull()))
        columns.append(value.alias(f.name))
    marked = raw.withColumn("fits", fits)
    line = F.coalesce(CORRUPT, F.to_csv(F.struct(*schema.names), {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
                                                                  "ignoreTrailingWhiteSpace": "false"}))
    return marked.where("fits").select(*columns), marked.where("not fits").select(line.alias("line"))


def load_csv(spark: SparkSession, table: str, path: str) -> tuple[DataFrame, DataFrame]:
    """Read ``path`` as rows of ``table`` that keep its rules; returns ``(rows, rejects)``.

    ``rejects`` has the ``line`` and its ``reasons``: ``unparsable`` or the broken rule names.
    """
    typed, misfits = read_csv(spark, table, path)
    checked = check_rows(typed, table_rules(table))
    columns = SCHEMAS[table].names
    broken = checked.where(F.size("violations") > 0).select(
        F.to_csv(F.struct(*columns)).alias("line"), F.col("violations").alias("reasons"))
    return checked.where(F.size("violations") == 0).select(*columns), broken.unionByName(
        misfits.withColumn("reasons", F.array(F.lit("unparsable"))))
