"""Small hand-worked cases for the reports' tie, null and empty-input rules.

All rows here are made up for the tests.
"""

import datetime as dt
from decimal import Decimal as D

from souk.plans import analytics, sales
from souk.sources.tables import SCHEMAS, Tables

T0 = dt.datetime(2025, 1, 6, 10, 0)  # a Monday


def tables(spark, products, orders, lines, refunds=(), customers=(), categories=()):
    frames = {
        "products": spark.createDataFrame(list(products), SCHEMAS["products"]),
        "shop_orders": spark.createDataFrame(list(orders), SCHEMAS["shop_orders"]),
        "shopping_carts": spark.createDataFrame(list(lines), SCHEMAS["shopping_carts"]),
        "refunds": spark.createDataFrame(list(refunds), SCHEMAS["refunds"]),
        "customers": spark.createDataFrame(list(customers), SCHEMAS["customers"]),
        "product_category": spark.createDataFrame(list(categories), SCHEMAS["product_category"]),
    }
    return Tables(spark, frames=frames)


def product(pid, price, cat=1):
    return (pid, f"name-{pid}", cat, D("1.00"), D(price))


def order(oid, cid, when=T0, status="COMPLETED"):
    return (oid, cid, when, None, status)


def test_refunded_spend_counts_completed_and_refunded_only(spark):
    t = tables(spark, [product("p", "10.00")],
               [order("o1", "a"), order("o2", "a"), order("o3", "a", status="CANCELLED")],
               [("o1", "p", "s", 1), ("o2", "p", "s", 2), ("o3", "p", "s", 4)],
               refunds=[("o1", "OTHER"), ("o1", "FRAUD_SUSPICION"), ("o3", "OTHER")],
               customers=[("a", "n", "s", "x", "QA", None)])
    assert [tuple(r) for r in sales.refunded_spend(t).collect()] == [("a", None, D("10.00"))]


def test_monthly_top_orders_keeps_ties(spark):
    t = tables(spark, [product("p", "1.00")],
               [order("oa1", "A"), order("oa2", "A"), order("ob", "B"), order("oc", "C")],
               [("oa1", "p", "s", 60), ("oa2", "p", "s", 60), ("ob", "p", "s", 100),
                ("oc", "p", "s", 100)])
    got = sorted(r.customer_id for r in sales.monthly_top_orders(t).collect())
    assert got == ["B", "C"]


def test_fraud_categories_first_quarter_with_name_ties(spark):
    cats = [(i, f"cat{i}") for i in range(5)]
    counts = {0: 9, 1: 7, 2: 7, 3: 2, 4: 1}
    products, orders, lines, refunds = [], [], [], []
    for c, n in counts.items():
        products.append(product(f"p{c}", "1.00", c))
        for k in range(n):
            oid = f"o{c}-{k}"
            orders.append(order(oid, "x"))
            lines.append((oid, f"p{c}", "s", 1))
            refunds.append((oid, "FRAUD_SUSPICION"))
    t = tables(spark, products, orders, lines, refunds, categories=cats)
    assert sorted(tuple(r) for r in sales.fraud_categories(t).collect()) == [
        ("cat0", 9), ("cat1", 7)]


def test_top_weekdays_ignores_days_without_sales(spark):
    mondays = [T0, T0 + dt.timedelta(days=7), T0 + dt.timedelta(days=14)]
    t = tables(spark, [product("p", "1.00")],
               [order("m1", "x", mondays[0]), order("m3", "x", mondays[2])],
               [("m1", "p", "s", 100), ("m3", "p", "s", 300)])
    assert [tuple(r) for r in sales.top_weekdays(t).collect()] == [("Monday", 200.0)]


def test_category_pairs_count_pairs_of_lines(spark):
    products = [product("x1", "1.00", 1), product("x2", "1.00", 1),
                product("y1", "1.00", 2), product("y2", "1.00", 2), product("y3", "1.00", 2)]
    t = tables(spark, products, [order("o", "c")],
               [("o", p[0], "s", 1) for p in products],
               categories=[(1, "X"), (2, "Y")])
    assert [tuple(r) for r in sales.category_pairs(t).collect()] == [("X", "Y", 6)]


def test_best_seller_gaps_across_categories(spark):
    products = [product("a", "1.00", 1), product("b", "1.00", 2), product("c", "1.00", 3)]
    t = tables(spark, products, [order("o", "c")],
               [("o", "a", "s", 10), ("o", "b", "s", 7), ("o", "c", "s", 7)],
               categories=[(1, "A"), (2, "B"), (3, "C")])
    got = [(r.product_id, r.diff_with_previous) for r in sales.category_best_sellers(t)
           .orderBy("total_ordered", "product_id", ascending=[False, True]).collect()]
    assert got == [("a", None), ("b", -3), ("c", 0)]


def test_cube_null_gender_and_grand_total(spark):
    t = tables(spark, [product("p", "1.00")], [order("o1", "f"), order("o2", "n")],
               [("o1", "p", "s", 10), ("o2", "p", "s", 5)],
               customers=[("f", "a", "b", "x", "QA", "F"), ("n", "a", "b", "x", "QA", None)])
    rows = {(r.gender, r.month, r.grouping_id): r.cart_total
            for r in sales.gender_month_cube(t).collect()}
    assert len(rows) == 6
    assert rows[(None, "January", 0)] == D("5.00")
    assert rows[(None, "January", 2)] == D("15.00")
    assert rows[(None, None, 3)] == D("15.00")


def test_cube_grand_total_on_empty_input(spark):
    t = tables(spark, [product("p", "1.00")], [], [])
    assert [tuple(r) for r in sales.gender_month_cube(t).collect()] == [(None, None, None, 3)]


def test_damage_ranks_have_gaps(spark):
    products = [product(p, "1.00", 1) for p in ("a", "b", "c")]
    orders, lines, refunds = [], [], []
    for p, n in (("a", 3), ("b", 3), ("c", 1)):
        for k in range(n):
            oid = f"{p}{k}"
            orders.append(order(oid, "x"))
            lines.append((oid, p, "s", 1))
            refunds.append((oid, "DAMAGED_DELIVERY"))
    t = tables(spark, products, orders, lines, refunds, categories=[(1, "C")])
    got = sorted((r.product_name, r.product_rank) for r in sales.damage_refund_ranking(t).collect())
    assert got == [("name-a", 1), ("name-b", 1), ("name-c", 3)]


def test_order_lines_count_identical_rows_once_and_skip_null_amounts(spark):
    t = tables(spark, [product("p", "2.50")], [order("o", "c"), order("open", "c", None)],
               [("o", "p", "s", 2), ("o", "p", "s", 2), ("o", "p", "t", 1), ("o", "p", None, None),
                ("open", "p", "s", 1)])
    rows = [(r.order_id, r.amount, r.line_total) for r in sales.order_lines(t).collect()]
    assert rows == [("o", 3, D("7.50"))]


def test_basket_pairs_of_rarer_products_are_found(spark):
    # The four most frequent products are never bought together; the best pair is of rarer ones.
    baskets = [[f"often{i % 4}"] for i in range(20)] + [["b", "a"], ["a", "b", "often0"], ["b", "c"]]
    t = tables(spark, [product(p, "1.00") for p in ["a", "b", "c", *(f"often{i}" for i in range(4))]],
               [order(f"o{i}", "A") for i in range(len(baskets))],
               [(f"o{i}", p, "s", 1) for i, basket in enumerate(baskets) for p in basket])
    assert [tuple(r) for r in analytics.product_basket_pairs(t, 1).collect()] == [("a", "b", 2)]
