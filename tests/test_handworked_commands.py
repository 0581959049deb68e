"""Hand-worked cases for the command operators. All rows are made up for the tests."""

import datetime as dt
from decimal import Decimal as D

from souk.operators import carts, inventory, sellers
from souk.sources.store import write_table
from souk.sources.tables import SCHEMAS, Tables

T0 = dt.datetime(2025, 3, 1)


def cmd(seq, command, seller=None, customer=None, product=None, plan=None, amount=None,
        orders=None, ok=None):
    return (seq, T0 + dt.timedelta(minutes=seq), command, seller, customer, product, plan,
            amount, orders, ok)


def tables(spark, **rows):
    frames = {name: spark.createDataFrame(list(rows.get(name, [])), SCHEMAS[name])
              for name in ("commands", "sellers", "plans", "stocks", "customers", "shop_orders",
                           "shopping_carts", "products")}
    return Tables(spark, frames=frames)


PLANS = [(1, "Solo", 2), (2, "Team", 4), (3, "Studio", 6)]


def outcomes(df):
    return [r.outcome for r in df.orderBy("seq").collect()]


def test_first_valid_sign_up_wins(spark):
    t = tables(spark, plans=PLANS, commands=[
        cmd(1, "sign_up", seller="new", plan=9), cmd(2, "sign_up", seller="new", plan=1),
        cmd(3, "sign_up", seller="new", plan=2), cmd(4, "sign_up", seller="x" * 37, plan=1)])
    got, added = sellers.register_sellers(t.commands, t.sellers, t.plans)
    assert outcomes(got) == ["FAILED", "OK", "FAILED", "FAILED"]
    assert [tuple(r) for r in added.collect()] == [("new", 0, 1)]


def test_sessions_respect_the_cap(spark):
    ev = [cmd(i, c, seller="s", ok=True) for i, c in
          enumerate(["sign_in", "sign_in", "sign_in", "sign_out", "sign_in"], 1)]
    ev.append(cmd(6, "sign_in", seller="s", ok=False))
    ev.append(cmd(7, "quit", seller="ghost"))
    t = tables(spark, plans=PLANS, sellers=[("s", 0, 1)], commands=ev + [ev[0]])
    got = sellers.admit_sessions(t.commands, t.sellers, t.plans)
    assert outcomes(got) == ["OK", "OK", "SESSIONS_FULL", "OK", "OK", "SIGNIN_FAILED", "FAILED"]
    assert [r.session_count for r in got.orderBy("seq").collect()][:5] == [1, 2, 2, 1, 2]


def test_plan_changes_refuse_downgrades(spark):
    t = tables(spark, plans=PLANS, sellers=[("s", 0, 2)], commands=[
        cmd(1, "subscribe", seller="s", plan=1), cmd(2, "subscribe", seller="s", plan=2),
        cmd(3, "subscribe", seller="s", plan=3), cmd(4, "subscribe", seller="s", plan=9)])
    got = sellers.change_plans(t.commands, t.sellers, t.plans)
    assert [(r.outcome, r.plan_id) for r in got.orderBy("seq").collect()] == [
        ("PLAN_DOWNGRADE", 2), ("OK", 2), ("OK", 3), ("FAILED", 3)]


def test_refused_stock_change_does_not_affect_later_ones(spark):
    t = tables(spark, stocks=[("p", "s", 5)], commands=[
        cmd(i, "change_stock", seller="s", product="p", amount=a)
        for i, a in enumerate([-7, -3, 4, -6], 1)])
    got = inventory.adjust_stock(t.commands, t.stocks)
    assert [(r.outcome, r.stock_count) for r in got.orderBy("seq").collect()] == [
        ("FAILED", 5), ("OK", 2), ("OK", 6), ("OK", 0)]


def test_cart_changes_follow_stock_and_weight_rules(spark):
    t = tables(spark, customers=[("c", "n", "s", "a", "QA", "F")],
               products=[("p", "w5", 1, D("5.00"), D("1.00"))], stocks=[("p", "s", 2)],
               commands=[cmd(i, "change_cart", customer="c", product="p", seller="s", amount=a)
                         for i, a in enumerate([2, 1, 1, 3, -5], 1)])
    folded = carts.change_carts(t.commands, t.customers, t.shop_orders, t.shopping_carts,
                                t.products, t.stocks)
    got = carts.cart_change_outcomes(folded)
    assert outcomes(got) == ["OK", "OK", "OVERWEIGHT", "NO_STOCK", "OK"]
    lines = folded.where("kind = 'line'").collect()
    assert lines == []
    assert folded.where("kind = 'cart_new'").count() == 1


def _purchase_tables(spark, cart_lines, stock, extra_commands=()):
    customers = [(f"c{i}", "n", "s", "a", "QA", "F") for i in range(len(cart_lines))]
    orders = [(f"o{i}", f"c{i}", None, None, "CREATED") for i in range(len(cart_lines))]
    lines = [(f"o{i}", p, "s", a) for i, cart in enumerate(cart_lines) for p, a in cart]
    commands = [cmd(i + 1, "purchase_cart", customer=f"c{i}") for i in range(len(cart_lines))]
    return tables(spark, customers=customers, shop_orders=orders, shopping_carts=lines,
                  stocks=[(p, "s", n) for p, n in stock],
                  commands=commands + list(extra_commands))


def test_purchases_compete_for_stock_in_seq_order(spark):
    t = _purchase_tables(spark, [[("A", 4), ("B", 2)], [("A", 3)], [("A", 3)],
                                 [("A", 2), ("B", 1)]], [("A", 5), ("B", 1)])
    got = carts.purchase_carts(t.commands, t.customers, t.shop_orders, t.shopping_carts, t.stocks)
    assert outcomes(got) == ["NO_STOCK", "OK", "NO_STOCK", "OK"]
    stocks, _ = carts.purchased_tables(got, t.shop_orders, t.shopping_carts, t.stocks)
    assert sorted(tuple(r) for r in stocks.collect()) == [("A", "s", 0), ("B", "s", 0)]


def test_empty_open_cart_is_bought_once(spark):
    t = tables(spark, customers=[("c", "n", "s", "a", "QA", "F")],
               shop_orders=[("o", "c", None, None, "CREATED")],
               commands=[cmd(1, "purchase_cart", customer="c"),
                         cmd(2, "purchase_cart", customer="c")])
    got = carts.purchase_carts(t.commands, t.customers, t.shop_orders, t.shopping_carts, t.stocks)
    assert outcomes(got) == ["OK", "EMPTY_CART"]


def test_shipping_is_all_or_nothing_and_deducts_again(spark):
    t = tables(spark, shop_orders=[("o", "c", T0, None, "RECEIVED")],
               shopping_carts=[("o", "p", "s", 2)], stocks=[("p", "s", 3)],
               commands=[cmd(1, "ship", orders=["o", "nope"]), cmd(2, "ship", orders=["o"]),
                         cmd(3, "ship", orders=["o"]), cmd(4, "ship", orders=[])])
    got = carts.ship_orders(t.commands, t.shop_orders, t.shopping_carts, t.stocks)
    assert outcomes(got) == ["FAILED", "OK", "FAILED", "OK"]
    stocks, orders = carts.shipped_tables(got, t.shop_orders, t.shopping_carts, t.stocks)
    assert [r.stock_count for r in stocks.collect()] == [1]
    assert [r.status for r in orders.collect()] == ["SHIPPED"]
    free = carts.ship_orders(t.commands, t.shop_orders, t.shopping_carts, t.stocks,
                             deduct_stock=False)
    assert outcomes(free) == ["FAILED", "OK", "OK", "OK"]


def _returns_case(spark, returned):
    # Cart 0 would return 5 units of A but fails on B (no stock row); cart 1
    # needs 3 units of A with none in stock, so it must not count on cart 0;
    # cart 2 returns ``returned`` units, after which cart 1 is tried again.
    customers = [(f"c{i}", "n", "s", "a", "QA", "F") for i in range(3)]
    orders = [(f"o{i}", f"c{i}", None, None, "CREATED") for i in range(3)]
    lines = [("o0", "A", "s", -5), ("o0", "B", "s", 1), ("o1", "A", "s", 3),
             ("o2", "A", "s", -returned), ("o2", "C", "s", 0)]
    t = tables(spark, customers=customers, shop_orders=orders, shopping_carts=lines,
               stocks=[("A", "s", 0), ("C", "s", 0)],
               commands=[cmd(i + 1, "purchase_cart", customer=f"c{i}") for i in (0, 1, 2)]
               + [cmd(4, "purchase_cart", customer="c1"), cmd(5, "purchase_cart", customer="c1")])
    got = carts.purchase_carts(t.commands, t.customers, t.shop_orders, t.shopping_carts, t.stocks)
    return outcomes(got)


def test_negative_lines_return_stock_only_when_their_purchase_succeeds(spark):
    assert _returns_case(spark, 2) == ["FAILED", "NO_STOCK", "OK", "NO_STOCK", "NO_STOCK"]


def test_a_refused_purchase_is_retried_after_stock_comes_back(spark):
    assert _returns_case(spark, 5) == ["FAILED", "NO_STOCK", "OK", "OK", "EMPTY_CART"]


def test_purchase_then_ship_deducts_stock_twice(spark):
    t = tables(spark, customers=[("c", "n", "s", "a", "QA", "F")],
               shop_orders=[("o", "c", None, None, "CREATED")],
               shopping_carts=[("o", "p", "s", 2)], stocks=[("p", "s", 5)],
               commands=[cmd(1, "purchase_cart", customer="c"), cmd(2, "ship", orders=["o"])])
    bought = carts.purchase_carts(t.commands, t.customers, t.shop_orders, t.shopping_carts,
                                  t.stocks)
    stocks, orders = carts.purchased_tables(bought, t.shop_orders, t.shopping_carts, t.stocks)
    assert [r.stock_count for r in stocks.collect()] == [3]
    assert [(r.status, r.order_time) for r in orders.collect()] == [
        ("RECEIVED", T0 + dt.timedelta(minutes=1))]
    stocks = stocks.withColumnRenamed("stock_count", "stock_count")
    for deduct, left in ((True, 1), (False, 3)):
        shipped = carts.ship_orders(t.commands, orders, t.shopping_carts, stocks,
                                    deduct_stock=deduct)
        after, _ = carts.shipped_tables(shipped, orders, t.shopping_carts, stocks,
                                        deduct_stock=deduct)
        assert [r.stock_count for r in after.collect()] == [left]


def open_cart(order, customer):
    return (order, customer, None, None, "CREATED")


def test_returned_units_in_a_later_cart_do_not_free_stock_before_it(spark):
    t = tables(spark, customers=[(c, c, c, "a", "TX", "F") for c in "AB"],
               shop_orders=[open_cart("a1", "A"), open_cart("a2", "A"), open_cart("a3", "A"), open_cart("b1", "B")],
               shopping_carts=[("a1", "Q", "s", 1), ("a2", "P", "s", 5), ("a3", "P", "s", -5), ("b1", "P", "s", 5)],
               stocks=[("P", "s", 5), ("Q", "s", 1)],
               commands=[cmd(1, "purchase_cart", customer="A"), cmd(2, "purchase_cart", customer="A"),
                         cmd(3, "purchase_cart", customer="B")])
    got = carts.purchase_carts(t.commands, t.customers, t.shop_orders, t.shopping_carts, t.stocks)
    assert outcomes(got) == ["OK", "OK", "NO_STOCK"]


def test_a_refused_cart_change_leaves_a_returned_line_as_it_is(spark):
    t = tables(spark, customers=[("A", "A", "A", "a", "TX", "F")], shop_orders=[open_cart("a1", "A")],
               shopping_carts=[("a1", "P", "s", -2)], stocks=[("P", "s", 5000), ("Q", "s", 5000)],
               products=[("P", "P", 1, D(5), D(1)), ("Q", "Q", 1, D(5), D(1))],
               commands=[cmd(1, "change_cart", seller="s", customer="A", product="P", amount=1000),
                         cmd(2, "change_cart", seller="s", customer="A", product="Q", amount=5)])
    got = carts.change_carts(t.commands, t.customers, t.shop_orders, t.shopping_carts, t.products, t.stocks)
    assert outcomes(carts.cart_change_outcomes(got)) == ["OVERWEIGHT", "OK"]


def test_a_line_without_seller_shrinks(spark):
    t = tables(spark, customers=[("A", "A", "A", "a", "TX", "F")], shop_orders=[open_cart("a1", "A")],
               shopping_carts=[("a1", "P", None, 3)], products=[("P", "P", 1, D(1), D(1))],
               commands=[cmd(1, "change_cart", customer="A", product="P", amount=-1)])
    got = carts.change_carts(t.commands, t.customers, t.shop_orders, t.shopping_carts, t.products, t.stocks)
    assert [r.amount for r in got.where("kind = 'line'").collect()] == [2]
