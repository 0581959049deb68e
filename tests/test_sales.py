"""Sales reports equal their reference SQL on the sf0.01 and odd tables."""

import pytest

from souk.plans import sales, sales_sql
from tests.conftest import data_dir
from tests.oracle import assert_same_rows, duck

CASES = [
    ("order_lines", sales.order_lines, sales_sql.ORDER_LINES),
    ("refunded_spend", sales.refunded_spend, sales_sql.REFUNDED_SPEND),
    ("monthly_top_orders", sales.monthly_top_orders, sales_sql.MONTHLY_TOP_ORDERS),
    ("fraud_categories", sales.fraud_categories, sales_sql.FRAUD_CATEGORIES),
    ("top_weekdays", sales.top_weekdays, sales_sql.TOP_WEEKDAYS),
    ("category_pairs", sales.category_pairs, sales_sql.CATEGORY_PAIRS),
    ("category_best_sellers", sales.category_best_sellers, sales_sql.CATEGORY_BEST_SELLERS),
    ("gender_month_cube", sales.gender_month_cube, sales_sql.GENDER_MONTH_CUBE),
    ("gender_month_pivot", sales.gender_month_pivot, sales_sql.GENDER_MONTH_PIVOT),
    ("damage_refund_ranking", sales.damage_refund_ranking, sales_sql.DAMAGE_REFUND_RANKING),
    ("orders_by_status", sales.orders_by_status, sales_sql.ORDERS_BY_STATUS),
    ("customer_order_view", sales.customer_order_view, sales_sql.CUSTOMER_ORDER_VIEW),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_report_matches_sql(spark, name, fn, sql, which):
    from souk.sources.tables import Tables
    import os
    root = data_dir(which) if which != "odd" else os.path.join(
        os.path.dirname(data_dir("sf0.01")), "odd")
    t = Tables.read(spark, root)
    assert_same_rows(fn(t), duck(root), sql)
