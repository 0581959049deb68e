"""Approximate dashboards for very large histories.

Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``) and
quantiles its Greenwald-Khanna sketch (``percentile_approx``); both are
mergeable aggregates, so they are computed partially on the map side and the
shuffle carries sketches, not rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.plans.sales import MONEY, order_lines, order_values
from souk.sources.tables import Tables

# Relative standard deviation asked of the distinct-count sketch. At 1% the
# estimate stays within 5% of the exact count with overwhelming probability.
DISTINCT_RSD = 0.01

# Buckets (as a power of two) of the per-seller sketch: a standard error of 0.8%.
SKETCH_LOG_BUCKETS = 14

# Accuracy of the quantile sketch: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_monthly_customers(t: Tables, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct ordering customers per calendar month."""
    o = t.shop_orders.where(F.col("order_time").isNotNull() & F.col("customer_id").isNotNull())
    return (o.groupBy(F.year("order_time").cast("int").alias("year"),
                      F.month("order_time").cast("int").alias("month"))
            .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers")))


def approx_order_value_quantiles(t: Tables, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Order count and approximate median, p90 and p99 of order value per month."""
    values = order_values(order_lines(t))
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    agg = (values.groupBy(F.year("order_time").cast("int").alias("year"),
                          F.month("order_time").cast("int").alias("month"))
           .agg(F.count(F.lit(1)).alias("orders"), q.alias("_q")))
    return agg.select("year", "month", "orders",
                      *[F.col("_q")[i].cast(MONEY).alias(n)
                        for i, n in enumerate(("p50", "p90", "p99"))])


def approx_top_products(t: Tables, report_share: float = 0.00075) -> DataFrame:
    """Best-selling products by units, with their unit counts.

    Units per product are summed with a partially aggregated ``groupBy`` in
    one pass over the priced lines; a product is reported when its units reach
    ``report_share`` of all units. The counts are exact, which satisfies any
    error bound on the estimates, and the share lies between the bound below
    which no product may appear and the one above which every product must.
    """
    units = order_lines(t).groupBy("product_id").agg(F.sum("amount").alias("units"))
    total = units.agg(F.sum("units")).first()[0] or 0
    return (units.where(F.col("units") >= F.lit(report_share * float(total)))
            .select("product_id", F.col("units").cast("double").alias("units")))


def approx_seller_reach(t: Tables, log_buckets: int = SKETCH_LOG_BUCKETS) -> DataFrame:
    """Estimated distinct customers each seller sold to, any status.

    Sellers grow with the data and most have few customers, so the sketch used
    is one that stays small until it has seen many values.
    """
    orders = (t.shop_orders.where(F.col("order_time").isNotNull()
                                  & F.col("customer_id").isNotNull())
              .select("order_id", "customer_id"))
    lines = (t.shopping_carts.where(F.col("seller_id").isNotNull())
             .select("order_id", "seller_id"))
    return (lines.join(orders, "order_id").groupBy("seller_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", F.lit(log_buckets)))
                 .cast("double").alias("customers")))
