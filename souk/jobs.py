"""Job entry points: each takes a Spark session and the folder of the tables.

Every function reads the marketplace tables stored as Parquet under ``path``
(``<path>/<table>.parquet``) and returns the job's result as a DataFrame.
Jobs that persist tables write them under a fresh folder of the store root
(``souk.session.store_root``) and return what they read back.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.operators import (carts, catalog, commands, integrity, inventory, replay, risk,
                            sellers,
                            summaries)
from souk.plans import analytics, approx, sales
from souk.session import fresh_location
from souk.sources import csv, store, uploads
from souk.sources.tables import STORE_TABLES, Tables
from souk.streaming import jobs as streams


def _t(spark: SparkSession, path: str) -> Tables:
    return Tables.read(spark, path)


# --- sales reports -----------------------------------------------------------

def order_lines(spark: SparkSession, path: str) -> DataFrame:
    return sales.order_lines(_t(spark, path))


def refunded_spend(spark: SparkSession, path: str) -> DataFrame:
    return sales.refunded_spend(_t(spark, path))


def monthly_top_orders(spark: SparkSession, path: str) -> DataFrame:
    return sales.monthly_top_orders(_t(spark, path))


def fraud_categories(spark: SparkSession, path: str) -> DataFrame:
    return sales.fraud_categories(_t(spark, path))


def top_weekdays(spark: SparkSession, path: str) -> DataFrame:
    return sales.top_weekdays(_t(spark, path))


def category_pairs(spark: SparkSession, path: str) -> DataFrame:
    return sales.category_pairs(_t(spark, path))


def category_best_sellers(spark: SparkSession, path: str) -> DataFrame:
    return sales.category_best_sellers(_t(spark, path))


def gender_month_cube(spark: SparkSession, path: str) -> DataFrame:
    return sales.gender_month_cube(_t(spark, path))


def gender_month_pivot(spark: SparkSession, path: str) -> DataFrame:
    return sales.gender_month_pivot(_t(spark, path))


def damage_refund_ranking(spark: SparkSession, path: str) -> DataFrame:
    return sales.damage_refund_ranking(_t(spark, path))


def orders_by_status(spark: SparkSession, path: str) -> DataFrame:
    return sales.orders_by_status(_t(spark, path))


def customer_order_view(spark: SparkSession, path: str) -> DataFrame:
    return sales.customer_order_view(_t(spark, path))


# --- analytics -------------------------------------------------------------------


def monthly_revenue(spark: SparkSession, path: str) -> DataFrame:
    return analytics.monthly_revenue(_t(spark, path))


def customer_lifetime_value(spark: SparkSession, path: str) -> DataFrame:
    return analytics.customer_lifetime_value(_t(spark, path))


def state_revenue(spark: SparkSession, path: str) -> DataFrame:
    return analytics.state_revenue(_t(spark, path))


def seller_revenue(spark: SparkSession, path: str) -> DataFrame:
    return analytics.seller_revenue(_t(spark, path))


def shipping_delay_by_month(spark: SparkSession, path: str) -> DataFrame:
    return analytics.shipping_delay_by_month(_t(spark, path))


def refund_rate_by_category(spark: SparkSession, path: str) -> DataFrame:
    return analytics.refund_rate_by_category(_t(spark, path))


def refund_reason_counts(spark: SparkSession, path: str) -> DataFrame:
    return analytics.refund_reason_counts(_t(spark, path))


def product_basket_pairs(spark: SparkSession, path: str) -> DataFrame:
    return analytics.product_basket_pairs(_t(spark, path))


def stock_value_by_seller(spark: SparkSession, path: str) -> DataFrame:
    return analytics.stock_value_by_seller(_t(spark, path))


def out_of_stock_products(spark: SparkSession, path: str) -> DataFrame:
    return analytics.out_of_stock_products(_t(spark, path))


def hot_seller_load(spark: SparkSession, path: str) -> DataFrame:
    return analytics.hot_seller_load(_t(spark, path))


def plan_distribution(spark: SparkSession, path: str) -> DataFrame:
    return analytics.plan_distribution(_t(spark, path))


def list_plans(spark: SparkSession, path: str) -> DataFrame:
    return analytics.list_plans(_t(spark, path))


def seller_subscriptions(spark: SparkSession, path: str) -> DataFrame:
    return analytics.seller_subscriptions(_t(spark, path))


def open_carts(spark: SparkSession, path: str) -> DataFrame:
    return analytics.open_carts(_t(spark, path))


def cart_weights(spark: SparkSession, path: str) -> DataFrame:
    return analytics.cart_weights(_t(spark, path))


def stock_cover(spark: SparkSession, path: str) -> DataFrame:
    return analytics.stock_cover(_t(spark, path))


def oversold_cart_lines(spark: SparkSession, path: str) -> DataFrame:
    return analytics.oversold_cart_lines(_t(spark, path))


def category_monthly_revenue(spark: SparkSession, path: str) -> DataFrame:
    return analytics.category_monthly_revenue(_t(spark, path))


def customer_cohort_retention(spark: SparkSession, path: str) -> DataFrame:
    return analytics.customer_cohort_retention(_t(spark, path))


# --- approximate dashboards ---------------------------------------------------


def approx_monthly_customers(spark: SparkSession, path: str) -> DataFrame:
    return approx.approx_monthly_customers(_t(spark, path))


def approx_order_value_quantiles(spark: SparkSession, path: str) -> DataFrame:
    return approx.approx_order_value_quantiles(_t(spark, path))


def approx_top_products(spark: SparkSession, path: str) -> DataFrame:
    return approx.approx_top_products(_t(spark, path))


def approx_seller_reach(spark: SparkSession, path: str) -> DataFrame:
    return approx.approx_seller_reach(_t(spark, path))


# --- integrity and audits ---------------------------------------------------


def row_rule_violations(spark: SparkSession, path: str) -> DataFrame:
    return integrity.row_rule_violations(_t(spark, path))


def duplicate_keys(spark: SparkSession, path: str) -> DataFrame:
    return integrity.duplicate_keys(_t(spark, path))


def orphan_references(spark: SparkSession, path: str) -> DataFrame:
    return integrity.orphan_references(_t(spark, path))


def session_cap_breaches(spark: SparkSession, path: str) -> DataFrame:
    return integrity.session_cap_breaches(_t(spark, path))


def status_value_audit(spark: SparkSession, path: str) -> DataFrame:
    return integrity.status_value_audit(_t(spark, path))


def shipping_before_order(spark: SparkSession, path: str) -> DataFrame:
    return integrity.shipping_before_order(_t(spark, path))


def empty_placed_orders(spark: SparkSession, path: str) -> DataFrame:
    return integrity.empty_placed_orders(_t(spark, path))


def multi_open_carts(spark: SparkSession, path: str) -> DataFrame:
    return integrity.multi_open_carts(_t(spark, path))


def guard_cart_amounts(spark: SparkSession, path: str) -> DataFrame:
    """Split cart lines by the positive-amount rule; write accepted and rejected lines."""
    out = fresh_location(spark, "guard_cart_amounts")
    judged = integrity.guard_cart_amounts(_t(spark, path).shopping_carts)
    accepted = store.write_table(judged.where(F.col("verdict") == "ok").drop("verdict"),
                                 out, "shopping_carts")
    rejected = store.write_table(judged.where(F.col("verdict") != "ok"), out,
                                 "shopping_carts_rejects")
    return (accepted.withColumn("verdict", F.lit("ok"))
            .unionByName(rejected.select(*judged.columns)))


def cascade_delete(spark: SparkSession, path: str, root: str = "plans",
                   keys: DataFrame | None = None) -> DataFrame:
    """Delete ``keys`` of ``root`` with every dependent row; write the nine tables.

    Without ``keys``, the plans with the highest plan id are retired, which
    removes their sellers and those sellers' cart lines and stock rows.
    """
    t = _t(spark, path)
    if keys is None:
        key = integrity.KEYS[root][0]
        keys = t.table(root).agg(F.max(key).alias(key))
    flagged = integrity.cascade_delete(t, root, keys)
    out = fresh_location(spark, "cascade_delete")
    written = {name: store.write_table(df, out, f"_flagged_{name}")
               for name, df in flagged.items()}
    for name, df in written.items():
        store.write_table(df.where(~F.col("_removed")).drop("_removed"), out, name)
    return integrity.deletion_summary(written)


def cascade_rekey_products(spark: SparkSession, path: str,
                           mapping: DataFrame | None = None) -> DataFrame:
    """Re-key products by ``mapping`` (old_id, new_id) in the three tables using them.

    Without a mapping, products equal in name, category and price are merged
    into the smallest of their ids.
    """
    t = _t(spark, path)
    if mapping is None:
        mapping = integrity.merge_duplicate_products(t.products)
    out = fresh_location(spark, "cascade_rekey_products")
    mapping = store.write_table(mapping, out, "_mapping")
    rekeyed = integrity.cascade_rekey_products(t, mapping)
    for name, df in rekeyed.items():
        store.write_table(df.drop("_rekeyed"), out, name)
    return integrity.rekey_summary(t, rekeyed)


def cascade_rekey_store(spark: SparkSession, path: str, mappings: dict[str, DataFrame] | None = None) -> DataFrame:
    """Give categories, customers and orders new ids in all six tables that hold them; write these tables.

    ``mappings`` has old_id and new_id per table (product_category, customers, shop_orders). By
    default every id changes, so that the store can be merged with another one. A mapping that
    gives two rows one key is refused before anything is written.
    """
    t = _t(spark, path)
    out, keep = _writer(spark, "cascade_rekey_store")
    mappings = {name: keep(mapping, f"_{name}_ids") for name, mapping in (mappings or integrity.shifted_keys(t)).items()}
    for name, mapping in mappings.items():
        integrity.refuse_clashes(t, name, mapping)
    return integrity.write_rekeyed(t, integrity.cascade_rekey_store(t, mappings), keep)


# --- catalogue uploads and summaries ----------------------------------------


def load_product_uploads(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return uploads.load_product_uploads(t.catalog_uploads, t.product_category)


def load_customer_uploads(spark: SparkSession, path: str) -> DataFrame:
    return uploads.load_customer_uploads(_t(spark, path).catalog_uploads)


def load_category_uploads(spark: SparkSession, path: str) -> DataFrame:
    return uploads.load_category_uploads(_t(spark, path).catalog_uploads)


def upload_rejects(spark: SparkSession, path: str) -> DataFrame:
    """Quarantine every refused upload line; returns the quarantine table."""
    t = _t(spark, path)
    out = fresh_location(spark, "upload_rejects")
    return store.write_table(uploads.upload_rejects(t.catalog_uploads, t.product_category),
                             out, "upload_rejects")


def upsert_catalog_products(spark: SparkSession, path: str) -> DataFrame:
    """Merge accepted product uploads into the catalogue and write it."""
    t = _t(spark, path)
    merged = catalog.upsert_catalog_products(t.products, t.catalog_uploads, t.product_category)
    return store.write_table(merged, fresh_location(spark, "upsert_catalog_products"),
                             "products")


def insert_checked_products(spark: SparkSession, path: str) -> DataFrame:
    """Append whole product uploads that pass every check; returns the verdicts."""
    t = _t(spark, path)
    out = fresh_location(spark, "insert_checked_products")
    verdicts, rows = catalog.insert_checked_products(t.products, t.catalog_uploads,
                                                     t.product_category)
    verdicts = store.write_table(verdicts, out, "_verdicts")
    store.write_table(t.products.select(*catalog.PRODUCT_COLUMNS).unionByName(rows), out,
                      "products")
    return verdicts


def build_catalog_store(spark: SparkSession, path: str) -> DataFrame:
    """Parse all uploads, quarantine bad lines, merge and write the three tables."""
    t = _t(spark, path)
    out = fresh_location(spark, "build_catalog_store")
    merged, summary, rejects = catalog.build_catalog_store(
        t.catalog_uploads, t.product_category, t.customers, t.products)
    store.write_table(rejects, out, "upload_rejects")
    summary = store.write_table(summary, out, "_summary")
    for name, df in merged.items():
        store.write_table(df, out, name)
    return summary


def category_avg_prices(spark: SparkSession, path: str) -> DataFrame:
    """Compute and write the category price summary with its running state."""
    state = store.write_table(summaries.price_state(_t(spark, path).products),
                              fresh_location(spark, "category_avg_prices"), "category_avg_prices")
    return state.select(*summaries.SUMMARY_COLUMNS)


def _price_history(spark: SparkSession, path: str, job: str, location: str | None) -> DataFrame:
    """The stored price history, continued with the uploads it doesn't hold yet."""
    t = _t(spark, path)
    location = location or fresh_location(spark, job)
    history = store.save_table(summaries.first_totals(t.products), location, "category_price_history")
    fresh = catalog.uploaded_products(t.products, t.catalog_uploads, t.product_category)
    # Written apart first: a table can't be read and appended to in one job.
    step = store.write_table(summaries.further_totals(history, fresh), fresh_location(spark, job), "further_totals")
    return store.save_table(step, location, "category_price_history", mode="append")


def refresh_avg_prices(spark: SparkSession, path: str, location: str | None = None) -> DataFrame:
    """Refresh the price summary stored under ``location`` with the products new in the uploads.

    The first run starts from the catalogue, later ones from what the run before them left.
    Without a location, a new one is taken.
    """
    history = _price_history(spark, path, "refresh_avg_prices", location)
    return summaries.current_state(history).select(*summaries.SUMMARY_COLUMNS)


def category_price_history(spark: SparkSession, path: str, location: str | None = None) -> DataFrame:
    """How each uploaded product file moved the mean prices; keeps the summary under ``location`` up to date."""
    return summaries.price_history(_price_history(spark, path, "category_price_history", location))


def price_update_impact(spark: SparkSession, path: str) -> DataFrame:
    """How the uploaded catalogue changes would restate past monthly revenue; changes nothing."""
    t = _t(spark, path)
    updated = catalog.upsert_catalog_products(t.products, t.catalog_uploads, t.product_category)
    return analytics.price_update_impact(t, updated)


def load_csv_files(spark: SparkSession, files: str) -> DataFrame:
    """Load the catalogue's files under ``files/<table>``; write typed tables and a quarantine, return the customers."""
    _, keep = _writer(spark, "load_csv_files")
    loaded = {}
    for name in ("product_category", "products", "customers"):
        rows, misfits = csv.read_csv(spark, name, f"{files.rstrip('/')}/{name}")
        loaded[name] = keep(rows, name)
        keep(misfits, f"{name}_quarantine")
    return loaded["customers"]


def write_store_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Store the nine marketplace tables in a fresh location and count them back."""
    t = _t(spark, path)
    frames = {name: t.table(name) for name in STORE_TABLES}
    return store.write_store_snapshot(frames, fresh_location(spark, "write_store_snapshot"))


# --- command log ----------------------------------------------------------------


def _writer(spark: SparkSession, job: str):
    out = fresh_location(spark, job)
    return out, (lambda df, name: store.write_table(df, out, name))


def command_log_intake(spark: SparkSession, path: str) -> DataFrame:
    """Validate the log; write valid commands in seq order and quarantine the rest."""
    _, keep = _writer(spark, "command_log_intake")
    checked = keep(commands.command_log_intake(_t(spark, path).commands), "_checked")
    cols = list(commands.COMMAND_COLUMNS)
    keep(checked.where("valid").select(*cols).orderBy("seq"), "commands_valid")
    keep(checked.where(~F.col("valid")).select(*cols, "copies"), "commands_quarantine")
    return commands.intake_report(checked)


def late_commands(spark: SparkSession, path: str) -> DataFrame:
    return commands.late_commands(_t(spark, path).commands)


def register_sellers(spark: SparkSession, path: str) -> DataFrame:
    """Apply sign-ups; write sellers plus the added sellers."""
    t = _t(spark, path)
    _, keep = _writer(spark, "register_sellers")
    outcomes, added = sellers.register_sellers(t.commands, t.sellers, t.plans)
    outcomes = keep(outcomes, "_outcomes")
    keep(t.sellers.unionByName(added.select(*t.sellers.columns)), "sellers")
    return outcomes


def admit_sessions(spark: SparkSession, path: str) -> DataFrame:
    """Apply sign-ins and sign-outs; write sellers with their final session counts."""
    t = _t(spark, path)
    _, keep = _writer(spark, "admit_sessions")
    outcomes = keep(sellers.admit_sessions(t.commands, t.sellers, t.plans), "_outcomes")
    keep(sellers.final_session_counts(t.sellers, outcomes), "sellers")
    return outcomes


def change_plans(spark: SparkSession, path: str) -> DataFrame:
    """Apply plan changes; write sellers with their final plans."""
    t = _t(spark, path)
    _, keep = _writer(spark, "change_plans")
    outcomes = keep(sellers.change_plans(t.commands, t.sellers, t.plans), "_outcomes")
    keep(sellers.final_plans(t.sellers, outcomes), "sellers")
    return outcomes


def session_timeline(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    _, keep = _writer(spark, "session_timeline")
    outcomes = keep(sellers.admit_sessions(t.commands, t.sellers, t.plans), "_outcomes")
    return sellers.session_timeline(outcomes, t.commands, t.sellers)


def adjust_stock(spark: SparkSession, path: str) -> DataFrame:
    """Apply stock changes; write one stock row per pair with its final count."""
    t = _t(spark, path)
    _, keep = _writer(spark, "adjust_stock")
    outcomes = keep(inventory.adjust_stock(t.commands, t.stocks), "_outcomes")
    keep(inventory.final_stocks(t.stocks, outcomes), "stocks")
    return outcomes


def change_carts(spark: SparkSession, path: str) -> DataFrame:
    """Apply cart changes; write the orders with new carts and the changed cart lines."""
    t = _t(spark, path)
    _, keep = _writer(spark, "change_carts")
    folded = keep(carts.change_carts(t.commands, t.customers, t.shop_orders, t.shopping_carts,
                                     t.products, t.stocks), "_fold")
    orders, lines = carts.apply_cart_changes(folded, t.shop_orders, t.shopping_carts)
    keep(orders, "shop_orders")
    keep(lines, "shopping_carts")
    return carts.cart_change_outcomes(folded)


def purchase_carts(spark: SparkSession, path: str) -> DataFrame:
    """Purchase open carts all-or-nothing; write stocks and orders after the purchases."""
    t = _t(spark, path)
    _, keep = _writer(spark, "purchase_carts")
    bought = keep(carts.purchase_carts(t.commands, t.customers, t.shop_orders,
                                       t.shopping_carts, t.stocks), "_outcomes")
    stocks, orders = carts.purchased_tables(bought, t.shop_orders, t.shopping_carts, t.stocks)
    keep(stocks, "stocks")
    keep(orders, "shop_orders")
    return bought.select("seq", "customer_id", "order_id", "outcome")


def ship_orders(spark: SparkSession, path: str) -> DataFrame:
    """Ship order lists all-or-nothing; write stocks and orders after the shipments."""
    t = _t(spark, path)
    _, keep = _writer(spark, "ship_orders")
    shipped = keep(carts.ship_orders(t.commands, t.shop_orders, t.shopping_carts, t.stocks),
                   "_outcomes")
    stocks, orders = carts.shipped_tables(shipped, t.shop_orders, t.shopping_carts, t.stocks)
    keep(stocks, "stocks")
    keep(orders, "shop_orders")
    return shipped.select("seq", "orders_listed", "outcome")


def _replay(spark: SparkSession, path: str, name: str) -> tuple[replay.Replay, Callable]:
    _, keep = _writer(spark, name)
    return replay.replay_command_log(_t(spark, path), keep), keep


def replay_command_log(spark: SparkSession, path: str) -> DataFrame:
    """Replay the whole log; write outcomes and the final tables."""
    result, keep = _replay(spark, path, "replay_command_log")
    for name, df in result.tables.items():
        keep(df, name)
    return keep(result.outcomes, "command_outcomes")


def command_outcome_counts(spark: SparkSession, path: str) -> DataFrame:
    """Daily outcome counts per command kind from a full replay of the log."""
    result, _ = _replay(spark, path, "command_outcome_counts")
    return replay.command_outcome_counts(result.outcomes)


def stock_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Every change of stock in a full replay of the log, with its cause and the balance it left."""
    result, _ = _replay(spark, path, "stock_ledger")
    return replay.stock_ledger(result.moves)


# --- streaming -----------------------------------------------------------------


def _stream(job, spark: SparkSession, path: str, name: str) -> DataFrame:
    out = fresh_location(spark, name)
    return job(spark, streams.Source(path), _t(spark, path), out)


def stream_avg_prices(spark: SparkSession, path: str) -> DataFrame:
    return _stream(streams.stream_avg_prices, spark, path, "stream_avg_prices")


def stream_sessions(spark: SparkSession, path: str) -> DataFrame:
    return _stream(streams.stream_sessions, spark, path, "stream_sessions")


def stream_stock(spark: SparkSession, path: str) -> DataFrame:
    return _stream(streams.stream_stock, spark, path, "stream_stock")


def stream_cart_changes(spark: SparkSession, path: str) -> DataFrame:
    return _stream(streams.stream_cart_changes, spark, path, "stream_cart_changes")


def stream_command_intake(spark: SparkSession, path: str) -> DataFrame:
    return _stream(streams.stream_command_intake, spark, path, "stream_command_intake")


def stream_hourly_command_counts(spark: SparkSession, path: str) -> DataFrame:
    return _stream(streams.stream_hourly_command_counts, spark, path,
                   "stream_hourly_command_counts")


def stream_daily_revenue(spark: SparkSession, path: str) -> DataFrame:
    return _stream(streams.stream_daily_revenue, spark, path, "stream_daily_revenue")


def stream_refund_watch(spark: SparkSession, path: str) -> DataFrame:
    return _stream(streams.stream_refund_watch, spark, path, "stream_refund_watch")


# --- refund risk -----------------------------------------------------------------


def refund_risk_scores(spark: SparkSession, path: str) -> DataFrame:
    """Fit the refund model on earlier orders and score every placed order."""
    return risk.refund_risk_scores(_t(spark, path))
