"""Cart changes, purchases and shipping applied in bulk from the command log.

Each operator applies the commands of its kind in ``seq`` order to the tables it
is given. They are settled like the whole log is (see ``storefront``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.functions.columns import FAILED, NO_STOCK, OK, OVERWEIGHT
from souk.operators.cart_tables import (MAX_CART_WEIGHT, PAIR, cart_lines, current_cart_ids,
                                        new_cart_id, new_cart_id_col, product_weights)
from souk.operators.commands import events
from souk.operators.fold import none_if_nan
from souk.operators.storefront import apply_in_sequence
from souk.plans.analytics import stock_pairs

__all__ = ["cart_lines", "current_cart_ids", "product_weights"]


# --- cart changes ------------------------------------------------------------

def _cart_step(state, row):
    if state is None:
        state = {"cart": None, "lines": {}, "weights": {}, "total": 0, "new": False,
                 "changed": False}
    kind = row["kind"]
    if kind == "cart":
        state["cart"] = row["order_id"]
        return state, None
    if kind == "line":
        key = (row["product_id"], row["seller_id"])
        state["lines"][key] = int(row["amount"])
        w = none_if_nan(row["weight"])
        state["weights"][key] = None if w is None else int(w)
        if w is not None:
            state["total"] += int(row["amount"]) * int(w)
        return state, None

    customer = row["customer_id"]
    amount = none_if_nan(row["amount"])
    weight = none_if_nan(row["weight"])
    stock = none_if_nan(row["stock"])
    key = (row["product_id"], row["seller_id"])
    outcome = OK
    if not row["customer_known"] or not row["product_known"] or amount is None:
        outcome = FAILED
    elif amount > 0:
        if stock is None:
            outcome = FAILED
        elif stock < amount:
            outcome = NO_STOCK
        elif weight is None:
            outcome = FAILED
        elif state["total"] + amount * weight > MAX_CART_WEIGHT:
            outcome = OVERWEIGHT
    if outcome == OK:
        if state["cart"] is None:
            state["cart"], state["new"] = new_cart_id(customer, int(row["seq"])), True
        amount = int(amount)
        if amount != 0:
            old = state["lines"].get(key)
            if amount > 0 or old is not None:
                w = weight if old is None else state["weights"].get(key)
                new = (old or 0) + amount
                if w is not None:
                    state["total"] += (max(new, 0) - (old or 0)) * int(w)
                if new > 0:
                    state["lines"][key] = new
                    state["weights"][key] = None if w is None else int(w)
                else:
                    state["lines"].pop(key, None)
                    state["weights"].pop(key, None)
                state["changed"] = True
    return state, {"kind": "event", "seq": row["seq"], "customer_id": customer,
                   "outcome": outcome, "order_id": state["cart"]}


def change_carts(commands: DataFrame, customers: DataFrame, orders: DataFrame,
                 carts: DataFrame, products: DataFrame, stocks: DataFrame) -> DataFrame:
    """Apply ``change_cart`` events in ``seq`` order.

    Returns rows by ``kind``: 'event' rows are the outcomes (seq,
    customer_id, outcome, order_id); 'cart_new' / 'cart_changed' rows name
    the carts the events opened or changed, and 'line' rows hold their final
    lines.
    """
    ev = events(commands, "change_cart")
    settled = apply_in_sequence(ev, customers, orders, carts, products, stocks)
    own = new_cart_id_col(F.col("customer_id"), F.col("seq"))
    outcomes = settled.outcomes.join(ev.select("seq", "customer_id"), "seq")
    opened = outcomes.where((F.col("outcome") == OK) & (F.col("order_id") == own)).select(
        "order_id", "customer_id", F.lit("cart_new").alias("kind"))
    touched = settled.carts.join(opened, "order_id", "left").withColumn(
        "kind", F.coalesce("kind", F.lit("cart_changed")))
    return (outcomes.select(F.lit("event").alias("kind"), "seq", "customer_id", "outcome", "order_id")
            .unionByName(touched, True)
            .unionByName(settled.cart_lines.withColumn("kind", F.lit("line")), True))


def cart_change_outcomes(folded: DataFrame) -> DataFrame:
    return (folded.where(F.col("kind") == "event")
            .select("seq", "customer_id", "outcome", "order_id"))


def apply_cart_changes(folded: DataFrame, orders: DataFrame,
                       carts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Orders with the new open carts, and cart lines with changed carts replaced."""
    new = folded.where(F.col("kind") == "cart_new").select(
        "order_id", "customer_id", F.lit(None).cast("timestamp_ntz").alias("order_time"),
        F.lit(None).cast("timestamp_ntz").alias("shipping_time"), F.lit("CREATED").alias("status"))
    touched = folded.where(F.col("kind").isin("cart_new", "cart_changed")).select("order_id")
    lines = folded.where(F.col("kind") == "line").select(
        "order_id", "product_id", "seller_id", F.col("amount").cast("int").alias("amount"))
    new_carts = carts.join(touched, "order_id", "left_anti").unionByName(lines)
    return orders.unionByName(new), new_carts


# --- shipping ----------------------------------------------------------------------

def ship_orders(commands: DataFrame, orders: DataFrame, carts: DataFrame, stocks: DataFrame,
                deduct_stock: bool = True) -> DataFrame:
    """Apply ``ship`` events all-or-nothing; one row per event with its outcome.

    Returns (seq, ts, order_ids, orders_listed, outcome). An id listed twice
    demands its lines twice. With ``deduct_stock=False`` stock is neither
    checked nor deducted and only unknown orders or a null list fail.
    """
    ev = events(commands, "ship")
    if deduct_stock:
        nobody = orders.select("customer_id").limit(0)
        outcomes = apply_in_sequence(ev, nobody, orders, carts, _no_products(stocks), stocks).outcomes
    else:
        unknown = (ev.select("seq", F.explode("order_ids").alias("order_id")).join(orders, "order_id", "left_anti")
                   .select("seq").distinct().withColumn("unknown", F.lit(True)))
        outcomes = ev.join(unknown, "seq", "left").select(
            "seq", F.when(F.col("order_ids").isNull() | F.col("unknown"), FAILED).otherwise(OK).alias("outcome"))
    listed = F.when(F.col("order_ids").isNotNull(), F.size("order_ids")).cast("int")
    return ev.join(outcomes, "seq").select("seq", "ts", "order_ids", listed.alias("orders_listed"), "outcome")


def _no_products(stocks: DataFrame) -> DataFrame:
    """Purchases and shipments don't depend on weights."""
    return stocks.limit(0).select("product_id", F.lit(None).cast("decimal(12,2)").alias("weight"))


def shipped_tables(shipped: DataFrame, orders: DataFrame, carts: DataFrame,
                   stocks: DataFrame, deduct_stock: bool = True) -> tuple[DataFrame, DataFrame]:
    """Stock pairs after the accepted shipments, and orders marked shipped."""
    ok = shipped.where(F.col("outcome") == OK)
    listed = ok.select("seq", "ts", F.explode("order_ids").alias("order_id"))
    pairs = stock_pairs(stocks)
    if deduct_stock:
        used = (listed.join(cart_lines(carts), "order_id").groupBy(*PAIR)
                .agg(F.sum("amount").alias("_used")))
        pairs = (pairs.join(used, PAIR, "left")
                 .select(*PAIR, (F.col("stock") - F.coalesce("_used", F.lit(0))).cast("int")
                         .alias("stock_count")))
    else:
        pairs = pairs.select(*PAIR, F.col("stock").alias("stock_count"))
    last = listed.groupBy("order_id").agg(F.max_by("ts", "seq").alias("_shipped_at"))
    new_orders = (orders.join(last, "order_id", "left")
                  .select("order_id", "customer_id", "order_time",
                          F.coalesce("_shipped_at", "shipping_time").alias("shipping_time"),
                          F.when(F.col("_shipped_at").isNotNull(), "SHIPPED")
                          .otherwise(F.col("status")).alias("status")))
    return pairs, new_orders


# --- purchases -------------------------------------------------------------------

def purchase_carts(commands: DataFrame, customers: DataFrame, orders: DataFrame,
                   carts: DataFrame, stocks: DataFrame) -> DataFrame:
    """Apply ``purchase_cart`` events; returns (seq, ts, customer_id, order_id, outcome).

    A customer's events buy its open carts in id order, each all-or-nothing.
    """
    ev = events(commands, "purchase_cart")
    settled = apply_in_sequence(ev, customers, orders, carts, _no_products(stocks), stocks)
    return ev.join(settled.outcomes, "seq").select("seq", "ts", "customer_id", "order_id", "outcome")


def purchased_tables(purchases: DataFrame, orders: DataFrame, carts: DataFrame,
                     stocks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stock pairs after the accepted purchases, and orders marked received."""
    ok = purchases.where(F.col("outcome") == OK).select("order_id", "ts")
    used = (cart_lines(carts.join(ok.select("order_id"), "order_id", "left_semi"))
            .groupBy(*PAIR).agg(F.sum("amount").alias("_used")))
    pairs = (stock_pairs(stocks).join(used, PAIR, "left")
             .select(*PAIR, (F.col("stock") - F.coalesce("_used", F.lit(0))).cast("int")
                     .alias("stock_count")))
    new_orders = (orders.join(ok.withColumnRenamed("ts", "_bought_at"), "order_id", "left")
                  .select("order_id", "customer_id",
                          F.coalesce("_bought_at", "order_time").alias("order_time"),
                          "shipping_time",
                          F.when(F.col("_bought_at").isNotNull(), "RECEIVED")
                          .otherwise(F.col("status")).alias("status")))
    return pairs, new_orders
