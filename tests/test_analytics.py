"""Analytics reports equal their reference SQL; estimates stay within bounds."""

import math
import os

import pytest

from souk.plans import analytics, analytics_sql, approx
from souk.sources.tables import Tables
from tests.conftest import data_dir
from tests.oracle import assert_same_rows, duck

CASES = [
    ("monthly_revenue", analytics.monthly_revenue, analytics_sql.MONTHLY_REVENUE),
    ("customer_lifetime_value", analytics.customer_lifetime_value,
     analytics_sql.CUSTOMER_LIFETIME_VALUE),
    ("state_revenue", analytics.state_revenue, analytics_sql.STATE_REVENUE),
    ("seller_revenue", analytics.seller_revenue, analytics_sql.SELLER_REVENUE),
    ("shipping_delay_by_month", analytics.shipping_delay_by_month,
     analytics_sql.SHIPPING_DELAY_BY_MONTH),
    ("refund_rate_by_category", analytics.refund_rate_by_category,
     analytics_sql.REFUND_RATE_BY_CATEGORY),
    ("refund_reason_counts", analytics.refund_reason_counts, analytics_sql.REFUND_REASON_COUNTS),
    ("product_basket_pairs", analytics.product_basket_pairs, analytics_sql.PRODUCT_BASKET_PAIRS),
    ("stock_value_by_seller", analytics.stock_value_by_seller, analytics_sql.STOCK_VALUE_BY_SELLER),
    ("out_of_stock_products", analytics.out_of_stock_products, analytics_sql.OUT_OF_STOCK_PRODUCTS),
    ("hot_seller_load", analytics.hot_seller_load, analytics_sql.HOT_SELLER_LOAD),
    ("plan_distribution", analytics.plan_distribution, analytics_sql.PLAN_DISTRIBUTION),
    ("list_plans", analytics.list_plans, analytics_sql.LIST_PLANS),
    ("seller_subscriptions", analytics.seller_subscriptions, analytics_sql.SELLER_SUBSCRIPTIONS),
    ("open_carts", analytics.open_carts, analytics_sql.OPEN_CARTS),
    ("stock_cover", analytics.stock_cover, analytics_sql.STOCK_COVER),
    ("cart_weights", analytics.cart_weights, analytics_sql.CART_WEIGHTS),
    ("oversold_cart_lines", analytics.oversold_cart_lines, analytics_sql.OVERSOLD_CART_LINES),
    ("category_monthly_revenue", analytics.category_monthly_revenue,
     analytics_sql.CATEGORY_MONTHLY_REVENUE),
    ("customer_cohort_retention", analytics.customer_cohort_retention,
     analytics_sql.CUSTOMER_COHORT_RETENTION),
]


def _root(which):
    if which == "odd":
        return os.path.join(os.path.dirname(data_dir("sf0.01")), "odd")
    return data_dir(which)


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_report_matches_sql(spark, name, fn, sql, which):
    root = _root(which)
    assert_same_rows(fn(Tables.read(spark, root)), duck(root), sql, rel=1e-9)


@pytest.mark.parametrize("which", ["sf0.01", "sf0.1"])
def test_distinct_estimates_within_five_percent(spark, which):
    root = _root(which)
    t = Tables.read(spark, root)
    con = duck(root)
    got = {(r.year, r.month): r.customers for r in approx.approx_monthly_customers(t).collect()}
    want = dict(((y, m), n) for y, m, n in con.execute(
        "SELECT year(order_time), month(order_time), count(DISTINCT customer_id) FROM shop_orders "
        "WHERE order_time IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1, 2").fetchall())
    assert set(got) == set(want)
    for k, n in want.items():
        assert abs(got[k] - n) <= 0.05 * n
    got = {r.seller_id: r.customers for r in approx.approx_seller_reach(t).collect()}
    want = dict(con.execute(
        "SELECT c.seller_id, count(DISTINCT o.customer_id) FROM shopping_carts c "
        "JOIN shop_orders o ON o.order_id = c.order_id WHERE c.seller_id IS NOT NULL "
        "AND o.order_time IS NOT NULL AND o.customer_id IS NOT NULL GROUP BY 1").fetchall())
    assert set(got) == set(want)
    for k, n in want.items():
        assert abs(got[k] - n) <= 0.05 * n


def test_quantiles_within_rank_bound(spark):
    from souk.plans import sales_sql
    root = _root("sf0.01")
    t = Tables.read(spark, root)
    con = duck(root)
    values = {}
    for y, m, v in con.execute("WITH" + sales_sql.ORDER_LINES_CTE + """
            SELECT year(order_time), month(order_time), sum(line_total) FROM order_lines
            GROUP BY order_id, year(order_time), month(order_time)""").fetchall():
        values.setdefault((y, m), []).append(v)
    rows = approx.approx_order_value_quantiles(t).collect()
    assert {(r.year, r.month) for r in rows} == set(values)
    for r in rows:
        vs = sorted(values[(r.year, r.month)])
        n = len(vs)
        assert r.orders == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert ranks, (q, v)
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_top_products_meet_bounds(spark):
    from souk.plans import sales_sql
    root = _root("sf0.01")
    t = Tables.read(spark, root)
    true_units = dict(duck(root).execute("WITH" + sales_sql.ORDER_LINES_CTE + """
        SELECT product_id, sum(amount) FROM order_lines GROUP BY 1""").fetchall())
    n = sum(true_units.values())
    got = {r.product_id: r.units for r in approx.approx_top_products(t).collect()}
    for p, u in true_units.items():
        if u > 0.001 * n:
            assert p in got
        if u < 0.0005 * n:
            assert p not in got
    for p, est in got.items():
        assert abs(est - true_units[p]) <= 0.0005 * n
