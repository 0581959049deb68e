"""Streaming forms of the stateful marketplace jobs.

Every job reads its input table as a file stream, keeps its state in the
query checkpoint and writes micro-batch results to batch logs (see
``souk.streaming.sinks``). Stopping and restarting a job resumes from the
checkpoint without losing or repeating rows, and any split of the input into
micro-batches gives the same final result as the batch operator.

Per-key command state (session counts, stock balances, open carts) is kept
with ``applyInPandasWithState``; a row whose ``seq`` is at or below the last
one applied for its key is a redelivered copy and is skipped. Stock pairs and
customers are hashed into state buckets (a bucket's state maps each of its
keys to that key's state), because the grouped-state API pays a fixed cost
per group and micro-batch; the bucket count scales with the number of
known keys. The other jobs are native streaming aggregations, de-duplicated
with ``dropDuplicates``.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from souk.functions.columns import exact_mean_2dp, hour_of
from souk.operators import carts as K
from souk.operators.commands import COMMAND_COLUMNS, is_valid
from souk.operators.fold import none_if_nan
from souk.operators.inventory import _stock_step
from souk.operators.sellers import _session_step
from souk.plans.analytics import stock_pairs
from souk.plans.sales import order_lines
from souk.session import stream_checkpoint
from souk.sources.tables import Tables
from souk.streaming.sinks import BatchLog, run_available, table_stream


class Source:
    """Where a stream reads a table: ``<root>/<table>.parquet`` by default, or
    every file of ``root`` matching ``glob``, at most ``max_files`` per batch."""

    def __init__(self, root: str, max_files: int | None = None, glob: str | None = None):
        self.root, self.max_files, self.glob = root, max_files, glob

    def stream(self, spark: SparkSession, name: str) -> DataFrame:
        return table_stream(spark, self.root, name, self.max_files, self.glob)


def _log(out: str, name: str) -> BatchLog:
    return BatchLog(f"{out.rstrip('/')}/{name}")


def _frame(rows: list[dict], columns: list[str]) -> pd.DataFrame:
    return pd.DataFrame({c: pd.Series([r.get(c) for r in rows], dtype=object)
                         for c in columns})


# applyInPandasWithState pays a fixed cost per group and micro-batch, so keys
# are hashed into buckets whose state maps each key to its own state. Buckets
# are sized from the number of known keys so that one holds about this many
# keys: state per bucket stays small however large the tables grow.
KEYS_PER_BUCKET = 64


def buckets_for(keys: DataFrame, out: str, name: str) -> int:
    """Bucket count giving about ``KEYS_PER_BUCKET`` of ``keys`` per bucket.

    It is stored under ``out`` when stream ``name`` first starts and kept from then
    on: keys find their state again although their number has grown.
    """
    spark, path = keys.sparkSession, f"{out.rstrip('/')}/_buckets/{name}"
    count = max(1, -(-keys.count() // KEYS_PER_BUCKET))
    spark.createDataFrame([(count,)], "buckets long").write.mode("ignore").parquet(path)
    return spark.read.parquet(path).first()["buckets"]


def _bucketed(key_cols: list[str], apply_one, columns: list[str]):
    """A group function over a bucket: rows of many keys, a JSON map of key states.

    ``apply_one(saved, rows)`` folds one key's new rows (sorted by seq, copies
    of applied seqs already dropped) from its saved state (None for a new
    key) and returns (new saved state, output rows).
    """
    def run(bucket, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        saved = json.loads(state.get[0]) if state.exists else {}
        records = pd.concat(list(pdfs)).sort_values("seq").to_dict("records")
        by_key: dict[str, list[dict]] = {}
        for rec in records:
            by_key.setdefault(json.dumps([rec[k] for k in key_cols]), []).append(rec)
        out = []
        for name, rows in by_key.items():
            prior = saved.get(name)
            last = prior[0] if prior is not None else -1
            fresh, seen = [], set()
            for r in rows:
                if r["seq"] > last and r["seq"] not in seen:
                    seen.add(r["seq"])
                    fresh.append(r)
            if not fresh:
                continue
            new_state, emitted = apply_one(None if prior is None else prior[1], fresh)
            saved[name] = [int(fresh[-1]["seq"]), new_state]
            out.extend(emitted)
        state.update((json.dumps(saved),))
        yield _frame(out, columns)
    return run


def _with_bucket(df: DataFrame, key_cols: list[str], buckets: int) -> DataFrame:
    return df.withColumn("_bucket", F.pmod(F.xxhash64(*key_cols), F.lit(buckets)))


BUCKET_STATE = "keys string"


# --- category price summary ---------------------------------------------------

def stream_avg_prices(spark: SparkSession, source: Source, static: Tables,
                      out: str) -> DataFrame:
    """Keep the category price summary as product rows arrive."""
    products = source.stream(spark, "products")
    agg = (products.where(F.col("category_id").isNotNull()).groupBy("category_id")
           .agg(F.sum("price").cast("decimal(38,2)").alias("price_sum"),
                F.count(F.lit(1)).alias("products")))
    log = _log(out, "category_avg_prices")

    def each(batch: DataFrame, batch_id: int) -> None:
        log.write(batch.withColumn("avg_price", exact_mean_2dp(F.col("price_sum"),
                                                               F.col("products"))), batch_id)

    run_available(agg.writeStream.outputMode("update").foreachBatch(each),
                  stream_checkpoint(out, "avg_prices"))
    return log.latest(spark, ["category_id"],
                      "category_id bigint, price_sum decimal(38,2), products bigint, "
                      "avg_price decimal(10,2)").select("category_id", "avg_price")


# --- per-key command state ----------------------------------------------------

SESSION_OUT = "seq bigint, seller_id string, outcome string, session_count int"
SESSION_STATE = "count int, last_seq long, known boolean"


def _sessions_with_state(key, pdfs: Iterator[pd.DataFrame],
                         state: GroupState) -> Iterator[pd.DataFrame]:
    pdf = pd.concat(list(pdfs)).sort_values("seq").drop_duplicates("seq")
    count, last_seq, known = state.get if state.exists else (None, -1, None)
    rows = []
    for rec in pdf.to_dict("records"):
        if rec["seq"] <= last_seq:
            continue
        if known is None:
            known = none_if_nan(rec["init_count"]) is not None
            count = int(rec["init_count"]) if known else None
        if known:
            count, out = _session_step(count, rec)
        else:
            out = {"seq": rec["seq"], "seller_id": rec["seller_id"],
                   "outcome": "SIGNIN_FAILED" if rec["command"] == "sign_in" else "FAILED",
                   "session_count": None}
        rows.append(out)
        last_seq = int(rec["seq"])
    state.update((count, last_seq, known))
    yield _frame(rows, ["seq", "seller_id", "outcome", "session_count"])


def stream_sessions(spark: SparkSession, source: Source, static: Tables, out: str) -> DataFrame:
    """Admit sign-ins and sign-outs continuously, keeping session counts as state."""
    start = (static.sellers.select("seller_id", F.col("session_count").alias("init_count"),
                                   "plan_id")
             .join(static.plans.select("plan_id", F.col("max_parallel_sessions").alias("cap")),
                   "plan_id", "left").drop("plan_id").persist())
    ev = (source.stream(spark, "commands")
          .where(F.col("command").isin("sign_in", "sign_out", "quit"))
          .select("seq", "command", "seller_id", "credentials_ok")
          .join(start, "seller_id", "left"))
    applied = ev.groupBy("seller_id").applyInPandasWithState(
        _sessions_with_state, SESSION_OUT, SESSION_STATE, "append",
        GroupStateTimeout.NoTimeout)
    outcomes, counts = _log(out, "session_outcomes"), _log(out, "session_counts")

    def each(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        outcomes.write(batch, batch_id)
        counts.write(batch.where(F.col("session_count").isNotNull()).groupBy("seller_id")
                     .agg(F.max_by("session_count", "seq").alias("session_count")), batch_id)
        batch.unpersist()

    run_available(applied.writeStream.outputMode("append").foreachBatch(each),
                  stream_checkpoint(out, "sessions"))
    return outcomes.read(spark, SESSION_OUT).drop("batch_id")


STOCK_OUT = "seq bigint, product_id string, seller_id string, outcome string, stock_count int"


def _stock_key_fold(saved, rows):
    """Fold one pair's new change_stock rows; saved state is [known, stock]."""
    if saved is None:
        known = none_if_nan(rows[0]["stock"]) is not None
        stock = int(rows[0]["stock"]) if known else None
    else:
        known, stock = saved
    out = []
    for rec in rows:
        if known:
            stock, row = _stock_step(stock, rec)
        else:
            row = {"seq": rec["seq"], "product_id": rec["product_id"],
                   "seller_id": rec["seller_id"], "outcome": "FAILED", "stock_count": None}
        out.append(row)
    return [known, stock], out


def stream_stock(spark: SparkSession, source: Source, static: Tables, out: str,
                 buckets: int | None = None) -> DataFrame:
    """Apply stock changes continuously, keeping each balance as state."""
    pairs = stock_pairs(static.stocks).persist()
    ev = (source.stream(spark, "commands").where(F.col("command") == "change_stock")
          .select("seq", "product_id", "seller_id", "amount")
          .join(pairs, ["product_id", "seller_id"], "left"))
    keys = ["product_id", "seller_id"]
    applied = (_with_bucket(ev, keys, buckets or buckets_for(pairs, out, "stock")).groupBy("_bucket")
               .applyInPandasWithState(
                   _bucketed(keys, _stock_key_fold, [c.split()[0] for c in STOCK_OUT.split(", ")]),
                   STOCK_OUT, BUCKET_STATE, "append", GroupStateTimeout.NoTimeout))
    outcomes, balances = _log(out, "stock_outcomes"), _log(out, "stock_balances")

    def each(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        outcomes.write(batch, batch_id)
        balances.write(batch.where(F.col("stock_count").isNotNull())
                       .groupBy("product_id", "seller_id")
                       .agg(F.max_by("stock_count", "seq").alias("stock_count")), batch_id)
        batch.unpersist()

    run_available(applied.writeStream.outputMode("append").foreachBatch(each),
                  stream_checkpoint(out, "stock"))
    return outcomes.read(spark, STOCK_OUT).drop("batch_id")


CART_OUT = "kind string, seq bigint, customer_id string, outcome string, order_id string, lines string"


def _cart_key_fold(saved, rows):
    """Fold one customer's new change_cart rows; saved state is the cart as JSON-able."""
    if saved is None:
        first = rows[0]
        cart, _ = K._cart_step(None, {"kind": "cart", "order_id": first["init_cart"]})
        for product, seller, amount, weight in json.loads(first["init_lines"] or "[]"):
            cart, _ = K._cart_step(cart, {
                "kind": "line", "product_id": product, "seller_id": seller,
                "amount": int(amount), "weight": None if weight is None else int(weight)})
    else:
        cart = {"cart": saved["cart"], "total": saved["total"], "new": saved["new"],
                "changed": saved["changed"],
                "lines": {(p, s): a for p, s, a, _ in saved["lines"]},
                "weights": {(p, s): w for p, s, _, w in saved["lines"]}}
    out = []
    for rec in rows:
        cart, row = K._cart_step(cart, {**rec, "kind": "event"})
        out.append({**row, "kind": "event"})
    entries = [[p, s, a, cart["weights"].get((p, s))] for (p, s), a in cart["lines"].items()]
    if cart["cart"] is not None and (cart["changed"] or cart["new"]):
        out.append({"kind": "cart", "customer_id": rows[0]["customer_id"],
                    "order_id": cart["cart"], "lines": json.dumps(entries)})
    return {"cart": cart["cart"], "total": int(cart["total"]), "new": cart["new"],
            "changed": cart["changed"], "lines": entries}, out


def cart_seeds(t: Tables) -> DataFrame:
    """Per customer: the current cart id and its lines (as JSON) to start the state."""
    current = K.current_cart_ids(t.shop_orders)
    lines = (K.cart_lines(t.shopping_carts.join(current.select("order_id"), "order_id",
                                                "left_semi"))
             .join(K.product_weights(t.products), "product_id", "left")
             .groupBy("order_id")
             .agg(F.to_json(F.collect_list(F.array(
                 "product_id", "seller_id", F.col("amount").cast("string"),
                 F.col("weight").cast("string")))).alias("_lines")))
    return current.join(lines, "order_id", "left").select(
        "customer_id", F.col("order_id").alias("init_cart"), F.col("_lines").alias("init_lines"))


def stream_cart_changes(spark: SparkSession, source: Source, static: Tables,
                        out: str, buckets: int | None = None) -> DataFrame:
    """Apply cart changes continuously, keeping each customer's open cart as state.

    The static tables are read once when the job starts and kept in memory.
    """
    known = (static.customers.select("customer_id").distinct()
             .withColumn("customer_known", F.lit(True)))
    weights = K.product_weights(static.products).withColumn("product_known", F.lit(True))
    known, weights = known.persist(), weights.persist()
    seeds = cart_seeds(static).persist()
    pairs = stock_pairs(static.stocks).persist()
    ev = (source.stream(spark, "commands").where(F.col("command") == "change_cart")
          .select("seq", "customer_id", "product_id", "seller_id", "amount")
          .join(known, "customer_id", "left")
          .join(weights, "product_id", "left")
          .join(pairs, ["product_id", "seller_id"], "left")
          .join(seeds, "customer_id", "left")
          .select("customer_id", "seq", "product_id", "seller_id",
                  F.col("amount").cast("bigint").alias("amount"), "weight",
                  F.col("stock").cast("bigint").alias("stock"),
                  F.coalesce("customer_known", F.lit(False)).alias("customer_known"),
                  F.coalesce("product_known", F.lit(False)).alias("product_known"),
                  "init_cart", "init_lines"))
    applied = (_with_bucket(ev, ["customer_id"], buckets or buckets_for(known, out, "carts"))
               .groupBy("_bucket")
               .applyInPandasWithState(
                   _bucketed(["customer_id"], _cart_key_fold,
                             [c.split()[0] for c in CART_OUT.split(", ")]),
                   CART_OUT, BUCKET_STATE, "append", GroupStateTimeout.NoTimeout))
    outcomes, current = _log(out, "cart_outcomes"), _log(out, "cart_lines")

    def each(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        outcomes.write(batch.where(F.col("kind") == "event")
                       .select("seq", "customer_id", "outcome", "order_id"), batch_id)
        current.write(batch.where(F.col("kind") == "cart")
                      .select("customer_id", "order_id", "lines"), batch_id)
        batch.unpersist()

    run_available(applied.writeStream.outputMode("append").foreachBatch(each),
                  stream_checkpoint(out, "carts"))
    return (outcomes.read(spark, "seq bigint, customer_id string, outcome string, "
                                 "order_id string")
            .select("seq", "customer_id", "outcome"))


# --- command intake and counts ------------------------------------------------

def stream_command_intake(spark: SparkSession, source: Source, static: Tables,
                          out: str) -> DataFrame:
    """Drop redelivered commands, quarantine invalid ones, append valid ones once."""
    commands = source.stream(spark, "commands")
    first = commands.dropDuplicates(["seq"]).withColumn("valid", is_valid())
    valid, quarantine = _log(out, "commands_valid"), _log(out, "commands_quarantine")
    seen = _log(out, "commands_seen")

    def each(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        valid.write(batch.where("valid").select(*COMMAND_COLUMNS), batch_id)
        quarantine.write(batch.where(~F.col("valid")).select(*COMMAND_COLUMNS), batch_id)
        seen.write(batch.select("seq", "ts", "command", "valid"), batch_id)
        batch.unpersist()

    run_available(first.writeStream.outputMode("append").foreachBatch(each),
                  stream_checkpoint(out, "intake"))
    copies = _log(out, "command_copies")
    counts = commands.groupBy("seq").agg(F.count(F.lit(1)).alias("copies"))
    run_available(counts.writeStream.outputMode("update")
                  .foreachBatch(lambda b, i: copies.write(b, i)),
                  stream_checkpoint(out, "copies"))
    return (seen.read(spark, "seq bigint, ts timestamp_ntz, command string, valid boolean")
            .drop("batch_id")
            .join(copies.latest(spark, ["seq"], "seq bigint, copies bigint"), "seq")
            .select("seq", "ts", "command", "valid", "copies"))


def stream_hourly_command_counts(spark: SparkSession, source: Source, static: Tables,
                                 out: str) -> DataFrame:
    """Distinct commands per issue hour and command text, late rows included."""
    commands = source.stream(spark, "commands").dropDuplicates(["seq"])
    counts = (commands.groupBy(hour_of(F.col("ts")).alias("hour"), "command")
              .agg(F.count(F.lit(1)).alias("commands")))
    log = _log(out, "hourly_command_counts")
    run_available(counts.writeStream.outputMode("update")
                  .foreachBatch(lambda b, i: log.write(b, i)),
                  stream_checkpoint(out, "hourly"))
    return log.latest(spark, ["hour", "command"],
                      "hour timestamp_ntz, command string, commands bigint")


# --- revenue and refunds --------------------------------------------------------

def stream_daily_revenue(spark: SparkSession, source: Source, static: Tables,
                         out: str) -> DataFrame:
    """Revenue and orders per order day, kept current as cart lines arrive."""
    orders = (static.shop_orders.where(F.col("order_time").isNotNull())
              .select("order_id", F.to_date("order_time").alias("day")).persist())
    prices = static.products.select("product_id", "price").persist()
    lines = source.stream(spark, "shopping_carts").where(F.col("amount").isNotNull())
    used = lines.join(orders, "order_id").join(prices, "product_id")
    revenue = (used.dropDuplicates(["order_id", "product_id", "seller_id", "amount"])
               .groupBy("day")
               .agg(F.sum(F.col("amount").cast("decimal(20,0)") * F.col("price"))
                    .cast("decimal(38,2)").alias("revenue")))
    order_count = (used.dropDuplicates(["order_id"]).groupBy("day")
                   .agg(F.count(F.lit(1)).alias("orders")))
    rev_log, ord_log = _log(out, "daily_revenue"), _log(out, "daily_orders")
    run_available(revenue.writeStream.outputMode("update")
                  .foreachBatch(lambda b, i: rev_log.write(b, i)),
                  stream_checkpoint(out, "daily_revenue"))
    run_available(order_count.writeStream.outputMode("update")
                  .foreachBatch(lambda b, i: ord_log.write(b, i)),
                  stream_checkpoint(out, "daily_orders"))
    return (rev_log.latest(spark, ["day"], "day date, revenue decimal(38,2)")
            .join(ord_log.latest(spark, ["day"], "day date, orders bigint"), "day")
            .select("day", "revenue", "orders"))


def stream_refund_watch(spark: SparkSession, source: Source, static: Tables,
                        out: str) -> DataFrame:
    """Refunded orders per category and reason as refund rows arrive."""
    order_categories = (order_lines(static)
                        .join(static.product_category.select("category_id"), "category_id",
                              "left_semi")
                        .select("order_id", "category_id").distinct().persist())
    refunds = source.stream(spark, "refunds").dropDuplicates(["order_id", "reason"])
    counts = (refunds.join(order_categories, "order_id")
              .groupBy("category_id", "reason")
              .agg(F.count(F.lit(1)).alias("refunded_orders")))
    log = _log(out, "refund_watch")
    run_available(counts.writeStream.outputMode("update")
                  .foreachBatch(lambda b, i: log.write(b, i)),
                  stream_checkpoint(out, "refund_watch"))
    return log.latest(spark, ["category_id", "reason"],
                      "category_id bigint, reason string, refunded_orders bigint")
