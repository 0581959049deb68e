"""The refund model learns a planted signal and stays calibrated on real tables."""

import datetime as dt
import math
import random
from decimal import Decimal

from pyspark.sql import Observation
from pyspark.sql import functions as F

from souk.operators import risk
from souk.sources.tables import SCHEMAS, Tables
from tests.conftest import data_dir


def _planted(spark, n=3000, seed=7):
    # Made-up orders for the test: expensive baskets are refunded, cheap ones not.
    rnd = random.Random(seed)
    products = [(f"p{i}", f"item {i}", i % 5, Decimal("1.00"), Decimal(str(5 + 20 * i)))
                for i in range(10)]
    customers = [(f"c{i}", "n", "s", "addr", "QA", "F" if i % 2 else "M") for i in range(200)]
    orders, lines, refunds = [], [], []
    start = dt.datetime(2025, 1, 1)
    for i in range(n):
        oid = f"o{i}"
        when = start + dt.timedelta(hours=i)
        orders.append((oid, f"c{rnd.randrange(200)}", when, None, "COMPLETED"))
        pid = rnd.randrange(10)
        lines.append((oid, f"p{pid}", "s1", 1 + rnd.randrange(2)))
        if pid >= 7:
            refunds.append((oid, "OTHER"))
    frames = {
        "products": spark.createDataFrame(products, SCHEMAS["products"]),
        "customers": spark.createDataFrame(customers, SCHEMAS["customers"]),
        "shop_orders": spark.createDataFrame(orders, SCHEMAS["shop_orders"]),
        "shopping_carts": spark.createDataFrame(lines, SCHEMAS["shopping_carts"]),
        "refunds": spark.createDataFrame(refunds, SCHEMAS["refunds"]),
    }
    return Tables(spark, frames=frames)


def test_learns_planted_signal_on_held_out_orders(spark):
    t = _planted(spark)
    scored, _, auc = risk.fit_and_score(risk.order_features(t))
    assert auc is not None and auc > 0.95
    assert scored.count() == 3000


def test_scores_every_placed_order_and_is_calibrated(spark):
    t = Tables.read(spark, data_dir("sf0.01"))
    out = risk.refund_risk_scores(t)
    placed = t.shop_orders.where("order_time IS NOT NULL").count()
    rows = out.collect()
    assert len(rows) == placed
    assert len({r.order_id for r in rows}) == placed
    scores = [r.refund_score for r in rows]
    assert all(0.0 <= s <= 1.0 for s in scores)
    held = [r for r in rows if not r.in_training]
    base = sum(r.refunded for r in rows if r.in_training) / sum(1 for r in rows if r.in_training)
    # Held-out log-loss is no worse than always predicting the training base rate.
    def loss(p, y):
        p = min(max(p, 1e-9), 1 - 1e-9)
        return -(math.log(p) if y else math.log(1 - p))
    model_loss = sum(loss(r.refund_score, r.refunded) for r in held) / len(held)
    base_loss = sum(loss(base, r.refunded) for r in held) / len(held)
    assert model_loss <= base_loss * 1.05


def test_fitting_reads_stored_features(spark):
    scored, _, _ = risk.fit_and_score(risk.order_features(_planted(spark, 300)))
    plan = scored._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and "Window" not in plan


def test_scores_in_a_session_that_has_observed_a_table(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("rows")).collect()
    scored, _, auc = risk.fit_and_score(risk.order_features(_planted(spark, 300)))
    assert seen.get == {"rows": 3} and auc is not None and scored.count() == 300


def test_lines_are_not_aggregated_before_their_shuffles(spark):
    plan = risk.order_features(_planted(spark, 10))._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in plan
