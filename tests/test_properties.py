"""Property tests: the folds equal a serial model on random made-up event logs."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from souk.operators import inventory, sellers
from souk.sources.tables import SCHEMAS

T0 = dt.datetime(2025, 1, 1)
SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

stock_events = st.lists(st.tuples(st.sampled_from(["p1", "p2", "p3"]),
                                  st.sampled_from(["s1", "s2"]),
                                  st.one_of(st.none(), st.integers(-6, 6))),
                        min_size=1, max_size=40)


def _commands(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["commands"])


@SETTINGS
@given(events=stock_events, start=st.integers(0, 5), copies=st.integers(0, 3))
def test_stock_fold_equals_serial_model(spark, events, start, copies):
    rows = [(i * 10, T0, "change_stock", s, None, p, None, a, None, None)
            for i, (p, s, a) in enumerate(events)]
    rows += rows[:copies]  # redelivered copies
    stocks = spark.createDataFrame([("p1", "s1", start), ("p2", "s1", start + 1),
                                    ("p1", "s2", 0)], SCHEMAS["stocks"])
    got = {r.seq: (r.outcome, r.stock_count)
           for r in inventory.adjust_stock(_commands(spark, rows), stocks).collect()}
    balance = {("p1", "s1"): start, ("p2", "s1"): start + 1, ("p1", "s2"): 0}
    want = {}
    for i, (p, s, a) in enumerate(events):
        if (p, s) not in balance:
            want[i * 10] = ("FAILED", None)
        elif a is None or balance[(p, s)] + a < 0:
            want[i * 10] = ("FAILED", balance[(p, s)])
        else:
            balance[(p, s)] += a
            want[i * 10] = ("OK", balance[(p, s)])
    assert got == want


session_events = st.lists(st.tuples(st.sampled_from(["a", "b", "ghost"]),
                                    st.sampled_from(["sign_in", "sign_out", "quit"]),
                                    st.booleans()),
                          min_size=1, max_size=40)


@SETTINGS
@given(events=session_events, start=st.integers(0, 4), width=st.sampled_from([0, 25, 70]))
def test_session_fold_equals_serial_model(spark, events, start, width):
    rows = [(i * 10, T0, c, s, None, None, None, None, None, ok)
            for i, (s, c, ok) in enumerate(events)]
    plans = spark.createDataFrame([(1, "Solo", 2), (2, "Team", 3)], SCHEMAS["plans"])
    table = spark.createDataFrame([("a", start, 1), ("b", 0, 2)], SCHEMAS["sellers"])
    got = {r.seq: (r.outcome, r.session_count) for r in
           sellers.admit_sessions(_commands(spark, rows), table, plans, width=width).collect()}
    count, cap = {"a": start, "b": 0}, {"a": 2, "b": 3}
    want = {}
    for i, (s, c, ok) in enumerate(events):
        if s not in count:
            want[i * 10] = ("SIGNIN_FAILED" if c == "sign_in" else "FAILED", None)
            continue
        if c == "sign_in":
            if not ok:
                res = "SIGNIN_FAILED"
            elif count[s] < cap[s]:
                count[s] += 1
                res = "OK"
            else:
                res = "SESSIONS_FULL"
        elif count[s] == 0:
            res = "FAILED"
        else:
            count[s] -= 1
            res = "OK"
        want[i * 10] = (res, count[s])
    assert got == want


cart_lines_st = st.lists(st.tuples(st.sampled_from(["A", "B", "C", "D"]), st.integers(-3, 4)),
                         min_size=0, max_size=3)


@settings(max_examples=15, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(carts=st.lists(cart_lines_st, min_size=1, max_size=5),
       buyers=st.lists(st.integers(0, 3), min_size=1, max_size=8),
       stock=st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 6)))
def test_purchases_equal_serial_model(spark, carts, buyers, stock):
    from souk.operators import carts as K
    # Made-up carts: cart i belongs to customer i % 3; pair D has no stock row.
    owners = [f"c{i % 3}" for i in range(len(carts))]
    orders = [(f"o{i}", owners[i], None, None, "CREATED") for i in range(len(carts))]
    lines = [(f"o{i}", p, "s", a) for i, cart in enumerate(carts) for p, a in cart]
    stock_rows = [("A", "s", stock[0]), ("B", "s", stock[1]), ("C", "s", stock[2])]
    customers = [(f"c{i}", "n", "s", "a", "QA", "F") for i in range(3)]
    rows = [(i + 1, T0, "purchase_cart", None, f"c{b}", None, None, None, None, None)
            for i, b in enumerate(buyers)]
    df = lambda name, data: spark.createDataFrame(data, SCHEMAS[name])
    got = {r.seq: (r.outcome, r.order_id) for r in K.purchase_carts(
        _commands(spark, rows), df("customers", customers), df("shop_orders", orders),
        df("shopping_carts", lines), df("stocks", stock_rows)).collect()}
    left = dict((p, n) for p, _, n in stock_rows)
    status = {o[0]: "CREATED" for o in orders}
    per_cart = {}
    for o, p, _, a in set(lines):  # identical cart rows count once
        per_cart.setdefault(o, {}).setdefault(p, 0)
        per_cart[o][p] += a
    want = {}
    for i, b in enumerate(buyers):
        mine = sorted(o for o, c, *_ in orders if c == f"c{b}" and status[o] == "CREATED")
        if f"c{b}" not in {c[0] for c in customers} or not mine:
            want[i + 1] = ("EMPTY_CART", None)
            continue
        o = mine[0]
        need = per_cart.get(o, {})
        if any(p not in left for p in need):
            want[i + 1] = ("FAILED", o)
        elif any(a > left[p] for p, a in need.items()):
            want[i + 1] = ("NO_STOCK", o)
        else:
            for p, a in need.items():
                left[p] -= a
            status[o] = "RECEIVED"
            want[i + 1] = ("OK", o)
    assert got == want
