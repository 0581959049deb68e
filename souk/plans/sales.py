"""Sales, refund and basket reports over priced order lines.

``order_lines`` is the base of every report: one priced row per placed order
and product. The reports are declarative DataFrame plans; they aggregate
before they join wherever the grain allows it, rank with aggregate-and-join
instead of windows over whole partitions of a key, and use global windows
only over results bounded by the small category dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from souk.functions.columns import (ENGLISH_MONTHS, iso_weekday, month_name,
                                    weekday_name)
from souk.sources.tables import Tables

MONEY = "decimal(38,2)"


def cart_line_amounts(carts: DataFrame, keys=("order_id", "product_id")) -> DataFrame:
    """Sum cart amounts per ``keys``, counting identical cart rows once.

    Lines with a null amount are ignored. Identical rows differ from other
    rows of the same key only in ``seller_id`` and ``amount``, so the sum over
    the distinct (seller_id, amount) pairs of a key is the sum over distinct
    rows. ``collect_set`` is aggregated partially on the map side, so one
    shuffle on ``keys`` suffices.
    """
    keys = list(keys)
    rest = [c for c in ("seller_id", "amount") if c not in keys]
    distinct_rows = F.collect_set(F.struct(*rest))
    summed = F.aggregate(distinct_rows, F.lit(0).cast("bigint"),
                         lambda acc, x: acc + x["amount"].cast("bigint"))
    return (carts.where(F.col("amount").isNotNull())
            .groupBy(*keys).agg(summed.alias("amount")))


def order_lines(t: Tables) -> DataFrame:
    """One priced row per placed order and product.

    A cart line is used when its order has an ``order_time`` and its product
    exists; amounts are summed over sellers (identical cart rows once) and
    ``line_total = amount x price`` exactly.
    """
    amounts = cart_line_amounts(t.shopping_carts)
    orders = (t.shop_orders.where(F.col("order_time").isNotNull())
              .select("order_id", "customer_id", "order_time", "shipping_time", "status"))
    products = t.products.select("product_id", F.col("name").alias("product_name"),
                                 "category_id", "price")
    lines = amounts.join(orders, "order_id").join(products, "product_id")
    return lines.select(
        "order_id", "customer_id", "order_time", "shipping_time", "status",
        "product_id", "product_name", "category_id", "amount", "price",
        (F.col("amount").cast("decimal(20,0)") * F.col("price")).cast(MONEY)
        .alias("line_total"))


def without_refunded(df: DataFrame, refunds: DataFrame) -> DataFrame:
    """Rows whose order has no refund row."""
    return df.join(refunds.select("order_id"), "order_id", "left_anti")


def net_lines(t: Tables, lines: DataFrame | None = None) -> DataFrame:
    """Priced lines of orders neither cancelled (exact text) nor refunded."""
    lines = order_lines(t) if lines is None else lines
    return without_refunded(lines.where(F.col("status") != "CANCELLED"), t.refunds)


def refunded_for(refunds: DataFrame, reason: str | None = None) -> DataFrame:
    """Order ids that have a refund row (with ``reason`` exactly, if given)."""
    if reason is not None:
        refunds = refunds.where(F.col("reason") == reason)
    return refunds.select("order_id")


def order_values(lines: DataFrame) -> DataFrame:
    """Value and units of each order with priced lines."""
    return lines.groupBy("order_id", "customer_id", "order_time").agg(
        F.sum("line_total").alias("value"), F.sum("amount").alias("units"))


def known_categories(lines: DataFrame, categories: DataFrame) -> DataFrame:
    """Attach the category name; lines without a known category are dropped."""
    cats = categories.select("category_id", F.col("name").alias("category_name"))
    return lines.join(cats, "category_id")


def top_per_group(df: DataFrame, group: list[str], value: str) -> DataFrame:
    """Rows whose ``value`` equals the largest of their group, ties kept.

    The maximum per group is a partially aggregated ``groupBy``; joining back on
    the group and the value itself keeps the join keys selective even when one
    group holds most rows.
    """
    best = df.groupBy(*group).agg(F.max(value).alias(value))
    return df.join(best, [*group, value])


def rank_desc_within(df: DataFrame, group: str, value: str, name: str) -> DataFrame:
    """``rank()`` of ``value`` descending within ``group``, without sorting groups.

    A row's rank is 1 plus the number of rows of its group with a larger
    value. That is computed on the histogram of (group, value), which is far
    smaller than the rows, and joined back, so no task has to sort a whole
    group.
    """
    hist = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))
    w = (Window.partitionBy(group).orderBy(F.col(value).desc())
         .rowsBetween(Window.unboundedPreceding, -1))
    ranks = hist.select(group, value,
                        (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("int").alias(name))
    return df.join(ranks, [group, value])


# --- reports ---------------------------------------------------------------

def refunded_spend(t: Tables, status: str = "COMPLETED") -> DataFrame:
    """Per customer, the value of orders with ``status`` that were refunded."""
    lines = order_lines(t).where(F.col("status") == status)
    lines = lines.join(refunded_for(t.refunds), "order_id", "left_semi")
    per_customer = lines.groupBy("customer_id").agg(F.sum("line_total").alias("total"))
    return (per_customer.join(t.customers.select("customer_id", "gender"), "customer_id")
            .select("customer_id", "gender", F.col("total").cast(MONEY)))


def monthly_top_orders(t: Tables) -> DataFrame:
    """The largest order of every calendar month, all statuses, ties kept."""
    values = (order_values(order_lines(t))
              .select("customer_id", F.year("order_time").cast("int").alias("year"),
                      F.month("order_time").cast("int").alias("month"),
                      F.col("value").alias("cart_total")))
    return (top_per_group(values, ["year", "month"], "cart_total")
            .select("customer_id", "year", "month", F.col("cart_total").cast(MONEY)))


def fraud_categories(t: Tables, reason: str = "FRAUD_SUSPICION", tiles: int = 4) -> DataFrame:
    """Category names in the first of ``tiles`` groups by count of fraud lines."""
    lines = order_lines(t).join(refunded_for(t.refunds, reason), "order_id", "left_semi")
    counts = (known_categories(lines, t.product_category)
              .groupBy(F.col("category_name").alias("name"))
              .agg(F.count(F.lit(1)).alias("fraud_count")))
    # One row per category name: the small, fixed category dimension bounds
    # this global window.
    w = Window.orderBy(F.col("fraud_count").desc(), F.col("name").asc())
    return (counts.withColumn("_tile", F.ntile(tiles).over(w))
            .where(F.col("_tile") == 1).select("name", "fraud_count"))


def top_weekdays(t: Tables, k: int = 3) -> DataFrame:
    """The ``k`` weekdays with the highest mean daily net revenue."""
    daily = (net_lines(t).groupBy(F.to_date("order_time").alias("day"))
             .agg(F.sum("line_total").alias("revenue")))
    per_weekday = (daily.groupBy(iso_weekday(F.col("day")).alias("iso_day"))
                   .agg(F.avg(F.col("revenue").cast("double")).alias("avg_daily_revenue")))
    top = per_weekday.orderBy(F.col("avg_daily_revenue").desc(), F.col("iso_day")).limit(k)
    return top.select(weekday_name(F.col("iso_day")).alias("weekday"), "avg_daily_revenue")


def category_pairs(t: Tables, k: int = 10) -> DataFrame:
    """The ``k`` category pairs with most pairs of lines within one order.

    Lines are first counted per (order, category); the self-join then pairs
    categories of one order, at most C(c, 2) rows for the c categories of the
    small, fixed category table.
    """
    kept = known_categories(net_lines(t), t.product_category)
    per_order = kept.groupBy("order_id", "category_id", "category_name").agg(
        F.count(F.lit(1)).alias("n"))
    a = per_order.select("order_id", F.col("category_id").alias("a_id"),
                         F.col("category_name").alias("a_name"), F.col("n").alias("a_n"))
    b = per_order.select("order_id", F.col("category_id").alias("b_id"),
                         F.col("category_name").alias("b_name"), F.col("n").alias("b_n"))
    pairs = (a.join(b, "order_id").where(F.col("a_id") < F.col("b_id"))
             .groupBy("a_id", "b_id", "a_name", "b_name")
             .agg(F.sum(F.col("a_n") * F.col("b_n")).alias("total_value")))
    labelled = pairs.select(
        F.least("a_name", "b_name").alias("category1"),
        F.greatest("a_name", "b_name").alias("category2"),
        F.col("total_value").cast("bigint"))
    return labelled.orderBy(F.col("total_value").desc(), "category1", "category2").limit(k)


def category_best_sellers(t: Tables) -> DataFrame:
    """Per category, the products with most units, and the gap between winners."""
    units = (known_categories(order_lines(t), t.product_category)
             .groupBy("category_id", "category_name", "product_id")
             .agg(F.sum("amount").alias("total_ordered")))
    winners = top_per_group(units, ["category_id"], "total_ordered")
    # Winners number about one per category, so this global window is small.
    w = Window.orderBy(F.col("total_ordered").desc(), F.col("product_id"))
    return winners.select(
        F.col("category_name").alias("name"), "product_id",
        F.col("total_ordered").cast("bigint"),
        (F.col("total_ordered") - F.lag("total_ordered").over(w)).cast("bigint")
        .alias("diff_with_previous"))


def _customer_lines(t: Tables) -> DataFrame:
    return order_lines(t).join(t.customers.select("customer_id", "gender"), "customer_id")


def gender_month_cube(t: Tables) -> DataFrame:
    """Spend by gender and month name with every subtotal.

    ``grouping_id`` is 2 x (gender rolled up) + (month rolled up). The grand
    total row is always present, even when no line is left.
    """
    lines = _customer_lines(t).withColumn("month", month_name(F.col("order_time")))
    cube = (lines.cube("gender", "month")
            .agg(F.sum("line_total").cast(MONEY).alias("cart_total"),
                 F.grouping_id().cast("int").alias("grouping_id")))
    # The grand total is the sum of the all-genders rows per month. A global
    # aggregate returns one row even on empty input, so the row always exists.
    total = (cube.where(F.col("grouping_id") == 2)
             .agg(F.sum("cart_total").cast(MONEY).alias("cart_total"))
             .select(F.lit(None).cast("string").alias("gender"),
                     F.lit(None).cast("string").alias("month"), "cart_total",
                     F.lit(3).alias("grouping_id")))
    return cube.where(F.col("grouping_id") != 3).unionByName(total)


def gender_month_pivot(t: Tables) -> DataFrame:
    """The gender-by-month cube as one row per gender group, a column per month."""
    cube = gender_month_cube(t).where(F.col("grouping_id").isin(0, 2))
    rows = cube.select(
        F.when(F.col("grouping_id") == 2, F.lit(None)).otherwise(F.col("gender"))
        .alias("gender"),
        (F.col("grouping_id") == 2).alias("is_total"),
        F.lower("month").alias("month"), "cart_total")
    months = [m.lower() for m in ENGLISH_MONTHS]
    pivot = rows.groupBy("gender", "is_total").pivot("month", months).agg(
        F.first("cart_total"))
    return pivot.select("gender", "is_total", *[F.col(m).cast(MONEY) for m in months])


def damage_refund_ranking(t: Tables, reason: str = "DAMAGED_DELIVERY") -> DataFrame:
    """Products ranked within their category by orders refunded for ``reason``."""
    lines = order_lines(t).join(refunded_for(t.refunds, reason), "order_id", "left_semi")
    per_product = (lines.groupBy("product_id", "product_name", "category_id")
                   .agg(F.count(F.lit(1)).alias("refund_orders")))
    named = known_categories(per_product, t.product_category)
    ranked = rank_desc_within(named, "category_id", "refund_orders", "product_rank")
    return ranked.select(F.col("category_name").alias("category"), "product_name",
                         F.col("refund_orders").cast("bigint"), "product_rank")


def orders_by_status(t: Tables, status: str = "CANCELLED") -> DataFrame:
    """Orders whose status equals ``status`` exactly; the filter reaches the scan."""
    return t.shop_orders.where(F.col("status") == status)


def customer_order_view(t: Tables, principal: str | None = None,
                        admin: bool | None = None) -> DataFrame:
    """Order history with customer names.

    With ``principal`` set to a customer id, only that customer's rows are
    returned; without one (an administrator) every row is. This is a row
    filter for reporting, not an access-control boundary.
    """
    customers = t.customers.select("customer_id", "name", "surname")
    rows = order_lines(t).join(customers, "customer_id")
    is_admin = principal is None if admin is None else admin
    if not is_admin:
        rows = rows.where(F.col("customer_id") == F.lit(principal))
    return rows.select("customer_id", "name", "surname", "order_id", "order_time",
                       "shipping_time", "status", "product_id", "product_name",
                       "amount", "price")

