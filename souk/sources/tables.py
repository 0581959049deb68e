"""Typed access to the marketplace tables stored as Parquet.

Each table is read with an explicit schema, so no inference pass runs and the
column types the operators rely on are pinned. ``Tables`` is the bundle the
operators take; it reads lazily, and every property is a plain DataFrame, so
Catalyst prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_MONEY = T.DecimalType(12, 2)
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "product_category": _schema(("category_id", _L), ("name", _S)),
    "plans": _schema(("plan_id", _L), ("name", _S), ("max_parallel_sessions", _I)),
    "products": _schema(("product_id", _S), ("name", _S), ("category_id", _L),
                        ("weight", _MONEY), ("price", _MONEY)),
    "customers": _schema(("customer_id", _S), ("name", _S), ("surname", _S),
                         ("address", _S), ("state", _S), ("gender", _S)),
    "sellers": _schema(("seller_id", _S), ("session_count", _I), ("plan_id", _L)),
    "stocks": _schema(("product_id", _S), ("seller_id", _S), ("stock_count", _I)),
    "shop_orders": _schema(("order_id", _S), ("customer_id", _S), ("order_time", _TS),
                           ("shipping_time", _TS), ("status", _S)),
    "shopping_carts": _schema(("order_id", _S), ("product_id", _S), ("seller_id", _S),
                              ("amount", _I)),
    "refunds": _schema(("order_id", _S), ("reason", _S)),
    "commands": _schema(("seq", _L), ("ts", _TS), ("command", _S), ("seller_id", _S),
                        ("customer_id", _S), ("product_id", _S), ("plan_id", _L),
                        ("amount", _I), ("order_ids", T.ArrayType(_S)),
                        ("credentials_ok", T.BooleanType())),
    "catalog_uploads": _schema(("line_id", _L), ("upload_id", _L), ("target", _S),
                               ("line_no", _I), ("line", _S)),
}

# The nine tables of the store (the command log and uploads are inputs only).
STORE_TABLES = ("product_category", "products", "customers", "shop_orders",
                "shopping_carts", "refunds", "plans", "sellers", "stocks")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored under ``root`` with its canonical schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


class Tables:
    """The marketplace tables under one folder, read on first use.

    Tables can be replaced with ``with_tables`` to run an operator against
    a changed store without touching the files.
    """

    def __init__(self, spark: SparkSession, root: str | None = None,
                 frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(frames or {})

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> "Tables":
        return cls(spark, root)

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.root is None:
                raise KeyError(f"table {name!r} was not given")
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    def with_tables(self, **frames: DataFrame) -> "Tables":
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.root, merged)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name in SCHEMAS or name in self._frames:
            return self.table(name)
        raise AttributeError(name)
