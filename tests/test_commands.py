"""Command operators equal the serial reference models on the test tables."""

import os

import pytest

from souk.operators import carts, commands_sql, inventory, sellers
from souk.sources.tables import Tables
from tests import models
from tests.conftest import data_dir
from tests.oracle import assert_same_rows, duck

ROOTS = {"sf0.01": lambda: data_dir("sf0.01"),
         "odd": lambda: os.path.join(os.path.dirname(data_dir("sf0.01")), "odd")}

_stores = {}


def store(which):
    if which not in _stores:
        _stores[which] = models.Store(ROOTS[which]())
    return _stores[which]


def _rows(df):
    return {r[0]: tuple(r) for r in df.collect()}


def _assert_equal(got, want):
    assert set(got) == set(want), (len(got), len(want), sorted(set(got) ^ set(want))[:5])
    bad = [(k, got[k], want[k]) for k in want if got[k] != want[k]]
    assert not bad, bad[:5]


@pytest.mark.parametrize("which", list(ROOTS))
def test_register_sellers(spark, which):
    t = Tables.read(spark, ROOTS[which]())
    outcomes, _ = sellers.register_sellers(t.commands, t.sellers, t.plans)
    _assert_equal(_rows(outcomes), models.register_sellers(store(which)))


@pytest.mark.parametrize("which", list(ROOTS))
def test_admit_sessions(spark, which):
    t = Tables.read(spark, ROOTS[which]())
    _assert_equal(_rows(sellers.admit_sessions(t.commands, t.sellers, t.plans)),
                  models.admit_sessions(store(which)))


@pytest.mark.parametrize("which", list(ROOTS))
def test_change_plans(spark, which):
    t = Tables.read(spark, ROOTS[which]())
    _assert_equal(_rows(sellers.change_plans(t.commands, t.sellers, t.plans)),
                  models.change_plans(store(which)))


@pytest.mark.parametrize("which", list(ROOTS))
def test_adjust_stock(spark, which):
    t = Tables.read(spark, ROOTS[which]())
    _assert_equal(_rows(inventory.adjust_stock(t.commands, t.stocks)),
                  models.adjust_stock(store(which)))


@pytest.mark.parametrize("which", list(ROOTS))
def test_change_carts(spark, which):
    t = Tables.read(spark, ROOTS[which]())
    folded = carts.change_carts(t.commands, t.customers, t.shop_orders, t.shopping_carts,
                                t.products, t.stocks)
    _assert_equal(_rows(carts.cart_change_outcomes(folded)), models.change_carts(store(which)))


@pytest.mark.parametrize("which", list(ROOTS))
def test_purchase_carts(spark, which):
    t = Tables.read(spark, ROOTS[which]())
    got = carts.purchase_carts(t.commands, t.customers, t.shop_orders, t.shopping_carts,
                               t.stocks).select("seq", "customer_id", "order_id", "outcome")
    _assert_equal(_rows(got), models.purchase_carts(store(which)))


@pytest.mark.parametrize("which", list(ROOTS))
def test_ship_orders(spark, which):
    t = Tables.read(spark, ROOTS[which]())
    got = carts.ship_orders(t.commands, t.shop_orders, t.shopping_carts, t.stocks).select(
        "seq", "orders_listed", "outcome")
    _assert_equal(_rows(got), models.ship_orders(store(which)))


@pytest.mark.parametrize("which", list(ROOTS))
@pytest.mark.parametrize("width", [1000, 37_000])
def test_admit_sessions_in_sequence_chunks(spark, which, width):
    t = Tables.read(spark, ROOTS[which]())
    got = sellers.admit_sessions(t.commands, t.sellers, t.plans, width=width)
    _assert_equal(_rows(got), models.admit_sessions(store(which)))


@pytest.mark.parametrize("which", list(ROOTS))
def test_command_jobs_match_reference_sql(spark, which):
    root = ROOTS[which]()
    t = Tables.read(spark, root)
    con = duck(root)
    outcomes = sellers.admit_sessions(t.commands, t.sellers, t.plans)
    cases = [
        (sellers.register_sellers(t.commands, t.sellers, t.plans)[0],
         commands_sql.REGISTER_SELLERS),
        (outcomes, commands_sql.ADMIT_SESSIONS),
        (sellers.session_timeline(outcomes, t.commands, t.sellers), commands_sql.SESSION_TIMELINE),
        (inventory.adjust_stock(t.commands, t.stocks), commands_sql.ADJUST_STOCK),
        (sellers.change_plans(t.commands, t.sellers, t.plans), commands_sql.CHANGE_PLANS),
    ]
    for df, sql in cases:
        assert_same_rows(df, con, sql)
