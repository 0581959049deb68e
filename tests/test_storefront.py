"""Commands of all kinds in one sequence, against a model that applies them one at a time."""

import datetime as dt
import os
import random
from decimal import Decimal

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from souk.functions.columns import packed_id, unpack_id, unpacked_id
from souk.sources.store import write_table
from souk.sources.tables import Tables
from tests import models

SCHEMAS = {
    "commands": {"seq": pa.int64(), "ts": pa.timestamp("us"), "command": pa.string(), "seller_id": pa.string(), "customer_id": pa.string(),
                 "product_id": pa.string(), "plan_id": pa.int64(), "amount": pa.int32(), "order_ids": pa.list_(pa.string()),
                 "credentials_ok": pa.bool_()},
    "products": {"product_id": pa.string(), "name": pa.string(), "category_id": pa.int64(), "weight": pa.decimal128(12, 2),
                 "price": pa.decimal128(12, 2)},
    "customers": {c: pa.string() for c in ("customer_id", "name", "surname", "address", "state", "gender")},
    "stocks": {"product_id": pa.string(), "seller_id": pa.string(), "stock_count": pa.int32()},
    "shop_orders": {"order_id": pa.string(), "customer_id": pa.string(), "order_time": pa.timestamp("us"),
                    "shipping_time": pa.timestamp("us"), "status": pa.string()},
    "shopping_carts": {"order_id": pa.string(), "product_id": pa.string(), "seller_id": pa.string(), "amount": pa.int32()},
    "plans": {"plan_id": pa.int64(), "name": pa.string(), "max_parallel_sessions": pa.int32()},
    "sellers": {"seller_id": pa.string(), "session_count": pa.int32(), "plan_id": pa.int64()},
}


def made_up_shops(folder, shops=60, commands=50, seed=5):
    """Tables of many small shops that share a log, with scarce stock, odd cart lines and shipments of open carts."""
    rng = random.Random(seed)
    rows = {name: [] for name in SCHEMAS}
    log = []
    for shop in range(shops):
        name = lambda kind, n: f"{kind}{n}-{shop}"
        products, sellers, customers = ([name(kind, i) for i in range(n)] for kind, n in (("p", 4), ("s", 2), ("c", 3)))
        rows["products"] += [(p, p, 1, rng.choice([None, *map(Decimal, ("0.50", "1.25", "4.00"))]), Decimal(1)) for p in products]
        rows["customers"] += [(c, c, c, "a", "NY", "F") for c in customers]
        rows["stocks"] += [(p, s, rng.randint(0, 8)) for p in products for s in sellers if rng.random() < 0.85]
        orders = [name("o", i) for i in range(6)]
        rows["shop_orders"] += [(o, rng.choice([*customers, None, "gone"]), None, None, rng.choice(["CREATED", "CREATED", "RECEIVED"]))
                                for o in orders]
        rows["shopping_carts"] += [(o, rng.choice(products), rng.choice([*sellers * 4, None]), rng.choice([1, 1, 2, 3, 0, -2, None]))
                                   for o in orders for _ in range(rng.randint(0, 3))]
        log += [(shop, orders, products, sellers, customers)] * commands
    rng.shuffle(log)
    kinds = ["change_stock"] * 3 + ["change_cart"] * 6 + ["show_cart"] + ["purchase_cart"] * 3 + ["ship"] * 2
    opened = {}
    for seq, (shop, orders, products, sellers, customers) in enumerate(log, start=3):
        kind, customer = rng.choice(kinds), rng.choice([*customers * 5, "gone"])
        if kind == "change_cart":
            opened.setdefault(shop, []).append(models._cart_id(customer, seq))
        ids = rng.choices(orders + opened.get(shop, [])[-3:] + ["nowhere"] * (rng.random() < 0.1), k=rng.randint(0, 2))
        rows["commands"].append((seq, dt.datetime(2025, 1, 1) + dt.timedelta(minutes=seq), kind,
                                 rng.choice(sellers) if kind in ("change_stock", "change_cart") else None,
                                 customer if kind in ("change_cart", "show_cart", "purchase_cart") else None,
                                 rng.choice(products) if kind in ("change_stock", "change_cart") else None, None,
                                 rng.choice([-3, -1, -1, 1, 1, 2, 4, 0, None]) if kind in ("change_stock", "change_cart") else None,
                                 ids if kind == "ship" else None, None))
    for table, types in SCHEMAS.items():
        columns = list(zip(*rows[table])) or [()] * len(types)
        pq.write_table(pa.table([pa.array(c, t) for c, t in zip(columns, types.values())], names=list(types)), f"{folder}/{table}.parquet")
    return str(folder)


def test_every_text_can_be_packed(spark):
    ids = ["00000000-0000-0000-0000-000000000000", "a4bdb666-fa04-4d00-bebd-2a4e51d3ba61", "A4BDB666-FA04-4D00-BEBD-2A4E51D3BA61",
           "a4bdb666-fa04-4d00-bebd-2a4e51d3ba61\n", "a4bdb666fa044d00bebd2a4e51d3ba61", "AAAAAAAAAAAAAAAAAAAAAA", "", "=", "p1-é", None]
    rows = spark.createDataFrame([(i,) for i in ids], "id string").select(F.col("id").alias("text"), packed_id("id"))
    got = rows.select("text", "id", unpacked_id("id").alias("back")).collect()
    assert [r.back for r in got] == ids and len({r.id for r in got}) == len(ids)
    assert [unpack_id(r.id) for r in got if r.id is not None] == ids[:-1]
