"""Writing tables the jobs produce, and reading them back.

Tables are Parquet folders under a location on shared storage. Writing a
result and reading it back also cuts the lineage of multi-step jobs, so a
lost executor only recomputes from the last written table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.sources.tables import STORE_TABLES


def table_location(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}"


def write_table(df: DataFrame, location: str, name: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as table ``name`` under ``location`` and return it read back."""
    path = table_location(location, name)
    df.write.mode(mode).option("compression", "zstd").parquet(path)
    # With the schema given, no job reads the files' footers first.
    stored = df.sparkSession.read
    return (stored.schema(df.schema) if mode == "overwrite" else stored).parquet(path)


def save_table(df: DataFrame, location: str, name: str, mode: str = "ignore") -> DataFrame:
    """Create table ``name`` under ``location`` unless it exists, then scan it.

    With the default mode an existing table is left as it is, like
    ``CREATE TABLE IF NOT EXISTS``; ``mode="append"`` adds the rows instead.
    """
    return write_table(df, location, name, mode)


def read_stored(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(table_location(location, name))


def write_store_snapshot(frames: dict[str, DataFrame], location: str) -> DataFrame:
    """Store each table under its own name (existing ones untouched), count rows back.

    Returns one row per table with the number of rows read back; the counts of
    all tables are computed in a single job.
    """
    counts = []
    for name in STORE_TABLES:
        stored = save_table(frames[name], location, name)
        counts.append(stored.groupBy().agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(name).alias("table_name"), "rows"))
    return reduce(lambda a, b: a.unionByName(b), counts)
