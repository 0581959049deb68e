"""Stock changes applied in bulk from the command log.

A change is refused when it would leave the stock of its (product, seller)
pair below zero, and a refused change does not affect later ones, so the
balance is a sequential fold per pair rather than a running sum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.functions.columns import FAILED, OK
from souk.operators.commands import events
from souk.operators.cart_tables import PAIR
from souk.operators.fold import none_if_nan
from souk.operators.storefront import change_stock_in_sequence
from souk.plans.analytics import stock_pairs


def _stock_step(state, row):
    stock = int(row["stock"]) if state is None else state
    delta = none_if_nan(row["amount"])
    if delta is None or stock + int(delta) < 0:
        outcome = FAILED
    else:
        stock, outcome = stock + int(delta), OK
    return stock, {"seq": row["seq"], "product_id": row["product_id"],
                   "seller_id": row["seller_id"], "outcome": outcome, "stock_count": stock}


def adjust_stock(commands: DataFrame, stocks: DataFrame) -> DataFrame:
    """Apply ``change_stock`` events; one row per event with the stock after it.

    Events for a pair without a stock row fail without state.
    """
    ev = events(commands, "change_stock").select("seq", *PAIR, "amount")
    steps = change_stock_in_sequence(ev, stocks)
    return ev.select("seq", *PAIR).join(steps, "seq", "left").select(
        "seq", *PAIR, F.when(F.col("short") | F.col("short").isNull(), FAILED).otherwise(OK).alias("outcome"),
        F.col("balance").cast("int").alias("stock_count"))


def final_stocks(stocks: DataFrame, outcomes: DataFrame) -> DataFrame:
    """One row per (product, seller) pair with the stock after its last event."""
    last = (outcomes.where(F.col("stock_count").isNotNull())
            .groupBy("product_id", "seller_id")
            .agg(F.max_by("stock_count", "seq").alias("_after")))
    return (stock_pairs(stocks).join(last, ["product_id", "seller_id"], "left")
            .select("product_id", "seller_id",
                    F.coalesce("_after", "stock").cast("int").alias("stock_count")))
