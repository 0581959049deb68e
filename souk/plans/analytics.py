"""Business analytics over the marketplace: revenue, customers, refunds, stock.

Aggregations are pushed below joins where the grain allows (lines are rolled
up to orders before they are rolled up to months or customers), so each
shuffle carries partial aggregates rather than raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.functions.columns import seconds_between
from souk.plans.sales import (MONEY, cart_line_amounts, net_lines, order_lines, order_values,
                              refunded_for, without_refunded)
from souk.session import fresh_location
from souk.sources.store import write_table
from souk.sources.tables import Tables


def distinct_cart_rows(carts: DataFrame) -> DataFrame:
    """Cart lines with identical rows counted once."""
    return carts.dropDuplicates(["order_id", "product_id", "seller_id", "amount"])


def stock_pairs(stocks: DataFrame) -> DataFrame:
    """Stock per (product, seller): the smallest count among its rows."""
    return stocks.groupBy("product_id", "seller_id").agg(
        F.min("stock_count").alias("stock"))


def open_orders(orders: DataFrame) -> DataFrame:
    """Orders in status ``CREATED`` (open carts)."""
    return orders.where(F.col("status") == "CREATED")


def summed_lines(carts: DataFrame, orders: DataFrame) -> DataFrame:
    """Lines of ``orders`` summed per (order, product, seller).

    Identical rows count once and null amounts are ignored.
    """
    lines = carts.where(F.col("amount").isNotNull()).join(
        orders.select("order_id"), "order_id", "left_semi")
    return (distinct_cart_rows(lines)
            .groupBy("order_id", "product_id", "seller_id")
            .agg(F.sum("amount").cast("bigint").alias("amount")))


def current_carts(orders: DataFrame) -> DataFrame:
    """Each customer's current cart: the open order with the smallest id."""
    return (open_orders(orders).where(F.col("customer_id").isNotNull())
            .groupBy("customer_id").agg(F.min("order_id").alias("order_id")))


# --- revenue -----------------------------------------------------------------

def monthly_revenue(t: Tables) -> DataFrame:
    """Net revenue, orders and units per calendar month."""
    orders = order_values(net_lines(t))
    return (orders.groupBy(F.year("order_time").cast("int").alias("year"),
                           F.month("order_time").cast("int").alias("month"))
            .agg(F.sum("value").cast(MONEY).alias("revenue"),
                 F.count(F.lit(1)).alias("orders"),
                 F.sum("units").cast("bigint").alias("units")))


def customer_lifetime_value(t: Tables) -> DataFrame:
    """Per customer: net orders, spend, and first and last order time."""
    per_customer = (order_values(net_lines(t)).groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("orders"),
                         F.sum("value").alias("total_spend"),
                         F.min("order_time").alias("first_order"),
                         F.max("order_time").alias("last_order")))
    return (t.customers.select("customer_id").join(per_customer, "customer_id", "left")
            .select("customer_id",
                    F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
                    F.coalesce("total_spend", F.lit(0)).cast(MONEY).alias("total_spend"),
                    "first_order", "last_order"))


def state_revenue(t: Tables) -> DataFrame:
    """Net revenue and buying customers per state code as stored."""
    per_customer = (net_lines(t).groupBy("customer_id")
                    .agg(F.sum("line_total").alias("revenue")))
    return (per_customer.join(t.customers.select("customer_id", "state"), "customer_id")
            .groupBy("state")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.sum("revenue").cast(MONEY).alias("revenue")))


def seller_revenue(t: Tables) -> DataFrame:
    """Units, net revenue and orders per seller id found on cart lines."""
    carts = distinct_cart_rows(
        t.shopping_carts.where(F.col("seller_id").isNotNull() & F.col("amount").isNotNull()))
    orders = t.shop_orders.where(F.col("order_time").isNotNull()
                                 & (F.col("status") != "CANCELLED")).select("order_id")
    orders = without_refunded(orders, t.refunds)
    priced = (carts.join(orders, "order_id")
              .join(t.products.select("product_id", "price"), "product_id"))
    per_order = priced.groupBy("seller_id", "order_id").agg(
        F.sum("amount").alias("units"),
        F.sum(F.col("amount").cast("decimal(20,0)") * F.col("price")).alias("revenue"))
    return per_order.groupBy("seller_id").agg(
        F.sum("units").cast("bigint").alias("units"),
        F.sum("revenue").cast(MONEY).alias("revenue"),
        F.count(F.lit(1)).alias("orders"))


def shipping_delay_by_month(t: Tables) -> DataFrame:
    """Shipping delay statistics per month of ordering."""
    o = t.shop_orders.where(F.col("order_time").isNotNull()
                            & F.col("shipping_time").isNotNull())
    delay = seconds_between(F.col("order_time"), F.col("shipping_time"))
    return (o.select(F.year("order_time").cast("int").alias("year"),
                     F.month("order_time").cast("int").alias("month"),
                     delay.alias("delay"))
            .groupBy("year", "month")
            .agg(F.count(F.lit(1)).alias("shipped"),
                 (F.avg("delay") / 3600.0).alias("avg_delay_hours"),
                 (F.max("delay") / 3600.0).alias("max_delay_hours"),
                 F.count(F.when(F.col("delay") < 0, 1)).alias("negative")))


# --- refunds -----------------------------------------------------------------

def refund_rate_by_category(t: Tables) -> DataFrame:
    """Share of orders containing a category that were refunded."""
    cats = t.product_category.select("category_id", "name")
    per = (order_lines(t).select("category_id", "order_id").distinct()
           .join(cats.select("category_id"), "category_id", "left_semi"))
    refunded = refunded_for(t.refunds).distinct().withColumn("_refunded", F.lit(1))
    counts = (per.join(refunded, "order_id", "left")
              .groupBy("category_id")
              .agg(F.count(F.lit(1)).alias("orders"),
                   F.count("_refunded").alias("refunded")))
    return (counts.join(cats, "category_id")
            .select("category_id", "name", "orders", "refunded",
                    (F.col("refunded") / F.col("orders")).alias("refund_rate")))


def refund_reason_counts(t: Tables) -> DataFrame:
    """Refund rows, orders and known orders per reason text as stored."""
    known = t.shop_orders.select("order_id").distinct().withColumn("_known", F.lit(True))
    r = t.refunds.join(known, "order_id", "left")
    return r.groupBy("reason").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("order_id").alias("orders"),
        F.countDistinct(F.when(F.col("_known"), F.col("order_id"))).alias("known_orders"))


# --- baskets -----------------------------------------------------------------

def product_basket_pairs(t: Tables, k: int = 100) -> DataFrame:
    """The ``k`` product pairs bought together in most net orders.

    Exact top-k without pairing every product of every order: a pair found in
    ``s`` orders has both products in at least ``s`` orders. The pairs of the most
    frequent products show how many orders ``k`` pairs reach at least; only products
    that frequent are paired in the end. Orders hold their products as numbers in the
    order of their ids, so that counting moves no ids.
    """
    spark = t.spark
    location = fresh_location(spark, "basket_pairs")
    kept = write_table(net_lines(t).select("order_id", "product_id"), location, "lines")
    products = write_table(kept.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).orderBy("product_id")
                           .withColumn("number", F.monotonically_increasing_id()), location, "products")
    item = F.struct("number", "n")
    baskets = write_table(kept.join(products, "product_id").groupBy("order_id").agg(F.collect_list(item).alias("items"))
                          .where(F.size("items") > 1).select("items"), location, "baskets")
    probe = products.orderBy(F.col("n").desc()).limit(max(2, 4 * int(k ** 0.5)))
    threshold = max(1, int(probe.agg(F.min("n")).first()[0] or 1))
    while True:
        frequent = baskets.select(F.filter("items", lambda item: item["n"] >= threshold)["number"].alias("items"))
        pairs = (frequent.select("items", F.explode("items").alias("a"))
                 .select("a", F.explode(F.filter("items", lambda b: b > F.col("a"))).alias("b"))
                 .groupBy("a", "b").agg(F.count(F.lit(1)).alias("orders")))
        top = pairs.orderBy(F.col("orders").desc(), "a", "b").limit(k).collect()
        reached = top[-1].orders if len(top) == k else 1
        if reached >= threshold:
            break
        threshold = reached
    numbers = {number for row in top for number in (row.a, row.b)}
    ids = dict(products.where(F.col("number").isin(*numbers)).select("number", "product_id").collect())
    rows = [(ids[row.a], ids[row.b], row.orders) for row in top]
    schema = "product_a string, product_b string, orders bigint"
    return spark.createDataFrame(rows, schema)


# --- sellers, plans and stock ------------------------------------------------

def stock_value_by_seller(t: Tables) -> DataFrame:
    """Pairs held, units and value at current prices per seller."""
    pairs = stock_pairs(t.stocks).join(t.products.select("product_id", "price"),
                                       "product_id", "left")
    return pairs.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.sum("stock").cast("bigint").alias("units"),
        F.sum(F.col("stock").cast("decimal(20,0)") * F.col("price")).cast(MONEY)
        .alias("stock_value"))


def out_of_stock_products(t: Tables) -> DataFrame:
    """Products whose sellers together hold no positive stock."""
    per_product = stock_pairs(t.stocks).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("sellers"), F.sum("stock").alias("total_stock"))
    return (t.products.select("product_id", "name")
            .join(per_product, "product_id", "left")
            .select("product_id", "name",
                    F.coalesce("sellers", F.lit(0)).cast("bigint").alias("sellers"),
                    F.coalesce("total_stock", F.lit(0)).cast("bigint").alias("total_stock"))
            .where(F.col("total_stock") <= 0))


def hot_seller_load(t: Tables) -> DataFrame:
    """Each seller's share of commands, cart lines and stock rows."""
    cmds = (t.commands.where(F.col("seller_id").isNotNull())
            .select("seq", "seller_id").distinct())
    zero = F.lit(0).cast("bigint")
    one = F.lit(1).cast("bigint")
    parts = (cmds.select("seller_id", one.alias("commands"), zero.alias("cart_lines"),
                         zero.alias("stock_rows"))
             .unionByName(t.shopping_carts.where(F.col("seller_id").isNotNull())
                          .select("seller_id", zero.alias("commands"),
                                  one.alias("cart_lines"), zero.alias("stock_rows")))
             .unionByName(t.stocks.where(F.col("seller_id").isNotNull())
                          .select("seller_id", zero.alias("commands"),
                                  zero.alias("cart_lines"), one.alias("stock_rows"))))
    counts = parts.groupBy("seller_id").agg(
        F.sum("commands").alias("commands"), F.sum("cart_lines").alias("cart_lines"),
        F.sum("stock_rows").alias("stock_rows"))
    total = cmds.count()
    share = (F.col("commands") / F.lit(float(total))) if total else F.lit(None).cast("double")
    return counts.select("seller_id", "commands", "cart_lines", "stock_rows",
                         share.alias("command_share"))


def plan_distribution(t: Tables) -> DataFrame:
    """Sellers and open sessions per plan id found in sellers or plans."""
    on_plan = t.sellers.groupBy("plan_id").agg(
        F.count(F.lit(1)).alias("sellers"), F.sum("session_count").alias("sessions"))
    plans = t.plans.select("plan_id", "name", F.col("max_parallel_sessions").alias("cap"))
    return (on_plan.join(plans, "plan_id", "full")
            .select("plan_id", "name",
                    F.coalesce("sellers", F.lit(0)).cast("bigint").alias("sellers"),
                    F.coalesce("sessions", F.lit(0)).cast("bigint").alias("sessions"),
                    "cap"))


def list_plans(t: Tables) -> DataFrame:
    """Every subscription plan."""
    return t.plans.select("plan_id", "name", "max_parallel_sessions")


def seller_subscriptions(t: Tables) -> DataFrame:
    """Each seller with a known plan, with the plan's name and session cap."""
    return (t.sellers.select("seller_id", "plan_id")
            .join(t.plans.select("plan_id", "name", "max_parallel_sessions"), "plan_id")
            .select("seller_id", "plan_id", "name", "max_parallel_sessions"))


# --- open carts --------------------------------------------------------------

def open_carts(t: Tables) -> DataFrame:
    """Every customer's current cart with its lines, or ``FAILED`` without one."""
    carts = current_carts(t.shop_orders)
    lines = summed_lines(t.shopping_carts, carts)
    return (t.customers.select("customer_id")
            .join(carts, "customer_id", "left")
            .join(lines, "order_id", "left")
            .select("customer_id", "order_id", "seller_id", "product_id", "amount",
                    F.when(F.col("order_id").isNull(), "FAILED").otherwise("OK")
                    .alias("outcome")))


def cart_weights(t: Tables) -> DataFrame:
    """Shipping weight of every open cart (null weights add nothing)."""
    carts = open_orders(t.shop_orders).select("order_id")
    lines = distinct_cart_rows(
        t.shopping_carts.where(F.col("amount").isNotNull())
        .join(carts.distinct(), "order_id", "left_semi"))
    weights = (lines.join(t.products.where(F.col("weight").isNotNull())
                          .select("product_id", "weight"), "product_id")
               .groupBy("order_id")
               .agg(F.sum(F.col("amount").cast("decimal(20,0)") * F.col("weight"))
                    .alias("weight")))
    return (carts.join(weights, "order_id", "left")
            .select("order_id", F.coalesce("weight", F.lit(0)).cast(MONEY).alias("weight")))


def oversold_cart_lines(t: Tables) -> DataFrame:
    """Open-cart lines asking for more than their seller's stock."""
    lines = summed_lines(t.shopping_carts, open_orders(t.shop_orders))
    joined = lines.join(stock_pairs(t.stocks), ["product_id", "seller_id"], "left")
    return (joined.where(F.col("stock").isNull() | (F.col("amount") > F.col("stock")))
            .select("order_id", "product_id", "seller_id", "amount",
                    F.col("stock").cast("int").alias("stock"),
                    F.when(F.col("stock").isNull(), "no_stock_row").otherwise("short")
                    .alias("problem")))


# --- category trends and cohorts ----------------------------------------------

def category_monthly_revenue(t: Tables) -> DataFrame:
    """Net revenue, units and orders per known category and calendar month."""
    cats = t.product_category.select("category_id", F.col("name").alias("category"))
    lines = net_lines(t).join(cats, "category_id")
    per_order = lines.groupBy("category_id", "category", "order_id",
                              F.year("order_time").cast("int").alias("year"),
                              F.month("order_time").cast("int").alias("month")).agg(
        F.sum("line_total").alias("revenue"), F.sum("amount").alias("units"))
    return per_order.groupBy("category_id", "category", "year", "month").agg(
        F.sum("revenue").cast(MONEY).alias("revenue"),
        F.sum("units").cast("bigint").alias("units"),
        F.count(F.lit(1)).alias("orders"))


def customer_cohort_retention(t: Tables) -> DataFrame:
    """Customers by the month of their first placed order, and how many came back.

    A customer's cohort is the calendar month of its earliest ``order_time``
    (any status); ``returned`` counts cohort customers with a placed order in
    a later month, ``orders`` all their placed orders.
    """
    placed = (t.shop_orders.where(F.col("order_time").isNotNull()
                                  & F.col("customer_id").isNotNull())
              .select("customer_id",
                      (F.year("order_time") * 12 + F.month("order_time") - 1).alias("m")))
    per_customer = placed.groupBy("customer_id").agg(
        F.min("m").alias("first"), F.max("m").alias("last"), F.count(F.lit(1)).alias("n"))
    return (per_customer.groupBy("first").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(F.col("last") > F.col("first"), 1)).alias("returned"),
        F.sum("n").cast("bigint").alias("orders"))
        .select((F.floor(F.col("first") / 12)).cast("int").alias("cohort_year"),
                (F.col("first") % 12 + 1).cast("int").alias("cohort_month"),
                "customers", "returned", "orders"))


# --- stock planning and price changes ---------------------------------------------

def stock_cover(t: Tables, days: int = 28) -> DataFrame:
    """How many days each pair's stock lasts at the rate of sale of the last ``days`` days of orders."""
    latest = t.shop_orders.agg(F.max("order_time")).first()[0]
    recent = t.shop_orders.where((F.col("order_time") > F.lit(latest) - F.expr(f"interval {days} days"))
                                 & (F.col("status") != "CANCELLED"))
    sold = summed_lines(t.shopping_carts, recent).groupBy("product_id", "seller_id").agg(F.sum("amount").alias("sold"))
    units = F.coalesce("sold", F.lit(0))
    held = F.greatest("stock", F.lit(0))
    return (stock_pairs(t.stocks).join(sold, ["product_id", "seller_id"], "left")
            .select("product_id", "seller_id", "stock", units.cast("bigint").alias("units_sold"),
                    F.when(units > 0, F.lit(days) * held / units).cast("double").alias("days_left")))


def price_update_impact(t: Tables, updated: DataFrame) -> DataFrame:
    """Monthly net revenue under the prices of ``products`` and of ``updated``, and how many lines differ."""
    prices = t.products.select("product_id", F.col("price").alias("old_price")).join(
        updated.select("product_id", F.col("price").alias("new_price")), "product_id", "full")
    orders = without_refunded(t.shop_orders.where(F.col("order_time").isNotNull() & (F.col("status") != "CANCELLED")), t.refunds)
    total = lambda price: (F.col("amount").cast("decimal(20,0)") * F.col(price)).cast(MONEY)
    lines = (cart_line_amounts(t.shopping_carts).join(orders.select("order_id", "order_time"), "order_id").join(prices, "product_id")
             .select("order_time", total("old_price").alias("before"), total("new_price").alias("after")))
    revenue = lambda column: F.coalesce(F.sum(column), F.lit(0)).cast(MONEY)
    return lines.groupBy(F.year("order_time").cast("int").alias("year"), F.month("order_time").cast("int").alias("month")).agg(
        revenue("before").alias("revenue_before"), revenue("after").alias("revenue_after"),
        F.count_if(~F.col("before").eqNullSafe(F.col("after"))).alias("changed_lines"))
