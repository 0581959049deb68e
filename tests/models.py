"""Serial reference models of the command operators.

Each model applies the events one at a time in ``seq`` order with plain
Python, exactly as the rules read, so it is an independent check of the
distributed operators (which split, sort and settle events in parallel).
"""

from __future__ import annotations

import hashlib
import uuid
from collections import defaultdict

from tests.oracle import duck


class Store:
    """The tables of one folder, loaded into Python structures."""

    def __init__(self, root: str):
        con = duck(root)
        q = lambda sql: con.execute(sql).fetchall()
        self.commands = {}
        for row in q("SELECT seq, ts, command, seller_id, customer_id, product_id, plan_id, "
                     "amount, order_ids, credentials_ok FROM commands ORDER BY seq"):
            self.commands.setdefault(row[0], row)
        self.plans = {p: cap for p, _, cap in q("SELECT * FROM plans")}
        self.sellers = {s: (c, p) for s, c, p in q("SELECT * FROM sellers")}
        self.customers = {r[0] for r in q("SELECT customer_id FROM customers")}
        self.weights = {p: w for p, w in q("SELECT product_id, weight FROM products")}
        self.pairs = {(p, s): n for p, s, n in q(
            "SELECT product_id, seller_id, min(stock_count) FROM stocks GROUP BY 1, 2")}
        self.orders = {o: (c, st) for o, c, st in q(
            "SELECT order_id, customer_id, status FROM shop_orders")}
        self.lines = defaultdict(dict)
        for o, p, s, a in q("SELECT order_id, product_id, seller_id, sum(amount) FROM "
                            "(SELECT DISTINCT * FROM shopping_carts WHERE amount IS NOT NULL) "
                            "GROUP BY 1, 2, 3"):
            self.lines[o][(p, s)] = int(a)

    def events(self, *kinds):
        return [c for seq, c in sorted(self.commands.items()) if c[2] in kinds]

    def open_carts(self, customer):
        if customer is None:
            return []
        return sorted(o for o, (c, st) in self.orders.items()
                      if c == customer and st == "CREATED")


def register_sellers(st: Store):
    taken = set(st.sellers)
    out = {}
    for seq, _, _, sid, _, _, plan, *_ in st.events("sign_up"):
        ok = (sid is not None and len(sid) <= 36 and sid not in taken and plan in st.plans)
        if ok:
            taken.add(sid)
        out[seq] = (seq, sid, "OK" if ok else "FAILED")
    return out


def admit_sessions(st: Store):
    counts = {s: c for s, (c, _) in st.sellers.items()}
    out = {}
    for seq, _, cmd, sid, *_rest in st.events("sign_in", "sign_out", "quit"):
        cred = _rest[-1]
        if sid not in counts:
            out[seq] = (seq, sid, "SIGNIN_FAILED" if cmd == "sign_in" else "FAILED", None)
            continue
        n = counts[sid]
        cap = st.plans.get(st.sellers[sid][1])
        if cmd == "sign_in":
            if cred is not True:
                res = "SIGNIN_FAILED"
            elif cap is None:
                res = "FAILED"
            elif n < cap:
                n, res = n + 1, "OK"
            else:
                res = "SESSIONS_FULL"
        elif n == 0:
            res = "FAILED"
        else:
            n, res = n - 1, "OK"
        counts[sid] = n
        out[seq] = (seq, sid, res, n)
    return out


def change_plans(st: Store):
    plan_of = {s: p for s, (_, p) in st.sellers.items()}
    out = {}
    for seq, _, _, sid, _, _, plan, *_ in st.events("subscribe"):
        if sid not in plan_of or plan is None or plan not in st.plans:
            out[seq] = (seq, sid, "FAILED", plan_of.get(sid))
            continue
        current = st.plans.get(plan_of[sid], 0)
        if st.plans[plan] >= current:
            plan_of[sid] = plan
            out[seq] = (seq, sid, "OK", plan)
        else:
            out[seq] = (seq, sid, "PLAN_DOWNGRADE", plan_of[sid])
    return out


def adjust_stock(st: Store):
    stock = dict(st.pairs)
    out = {}
    for seq, _, _, sid, _, pid, _, amount, *_ in st.events("change_stock"):
        key = (pid, sid)
        if key not in stock or pid is None or sid is None:
            out[seq] = (seq, pid, sid, "FAILED", None)
            continue
        if amount is None or stock[key] + amount < 0:
            out[seq] = (seq, pid, sid, "FAILED", stock[key])
        else:
            stock[key] += amount
            out[seq] = (seq, pid, sid, "OK", stock[key])
    return out


def _cart_id(customer, seq):
    return str(uuid.UUID(hashlib.md5(f"{customer}#{seq}".encode()).hexdigest()))


def change_carts(st: Store):
    carts = {}
    out = {}
    for seq, _, _, sid, cid, pid, _, amount, *_ in st.events("change_cart"):
        if cid not in carts:
            existing = st.open_carts(cid)
            carts[cid] = (existing[0], dict(st.lines.get(existing[0], {}))) if existing else None
        cart = carts[cid]
        key = (pid, sid)

        def total(lines):
            return sum(a * st.weights[p] for (p, _), a in lines.items()
                       if st.weights.get(p) is not None)

        res = "OK"
        if cid not in st.customers or pid not in st.weights or amount is None:
            res = "FAILED"
        elif amount > 0:
            stock = st.pairs.get(key) if sid is not None else None
            w = st.weights[pid]
            if stock is None:
                res = "FAILED"
            elif stock < amount:
                res = "NO_STOCK"
            elif w is None:
                res = "FAILED"
            elif total(cart[1] if cart else {}) + amount * w > 15:
                res = "OVERWEIGHT"
        if res == "OK":
            if cart is None:
                cart = carts[cid] = (_cart_id(cid, seq), {})
            lines = cart[1]
            if amount > 0:
                lines[key] = lines.get(key, 0) + amount
            elif amount < 0 and key in lines:
                lines[key] += amount
                if lines[key] <= 0:
                    del lines[key]
        out[seq] = (seq, cid, res, cart[0] if cart else None)
    return out


def purchase_carts(st: Store):
    stock = dict(st.pairs)
    status = {o: s for o, (_, s) in st.orders.items()}
    out = {}
    for seq, _, _, _, cid, *_ in st.events("purchase_cart"):
        carts = sorted(o for o, (c, _) in st.orders.items()
                       if c == cid and status[o] == "CREATED") if cid in st.customers else []
        if not carts:
            out[seq] = (seq, cid, None, "EMPTY_CART")
            continue
        o = carts[0]
        lines = st.lines.get(o, {})
        if any(s is None or (p, s) not in stock for (p, s) in lines):
            res = "FAILED"
        elif any(a > stock[k] for k, a in lines.items()):
            res = "NO_STOCK"
        else:
            for k, a in lines.items():
                stock[k] -= a
            status[o] = "RECEIVED"
            res = "OK"
        out[seq] = (seq, cid, o, res)
    return out


def ship_orders(st: Store):
    stock = dict(st.pairs)
    out = {}
    for seq, _, _, _, _, _, _, _, ids, *_ in st.events("ship"):
        if ids is None:
            out[seq] = (seq, None, "FAILED")
            continue
        demand = defaultdict(int)
        res = "OK"
        for o in ids:
            if o not in st.orders:
                res = "FAILED"
            for k, a in st.lines.get(o, {}).items():
                demand[k] += a
        if res == "OK" and any(k[1] is None or k not in stock or a > stock[k]
                               for k, a in demand.items()):
            res = "FAILED"
        if res == "OK":
            for k, a in demand.items():
                stock[k] -= a
        out[seq] = (seq, len(ids), res)
    return out


def storefront(st: Store):
    """Stock, cart, purchase and shipping commands of the log, applied one at a time.

    Returns outcomes by ``seq``, the moves of stock as (seq, product, seller, command, change,
    balance), and the store's final stock, cart lines and order states.
    """
    stock, orders = dict(st.pairs), dict(st.orders)
    lines = {o: dict(own) for o, own in st.lines.items()}
    outcomes, moves = {}, []

    def move(seq, command, needs):
        for (product, seller), need in needs.items():
            stock[product, seller] -= need
            if need:
                moves.append((seq, product, seller, command, -need, stock[product, seller]))

    def fits(needs):
        if any(seller is None or (product, seller) not in stock for product, seller in needs):
            return "FAILED"
        return "OK" if all(need <= stock[pair] for pair, need in needs.items()) else "NO_STOCK"

    for seq, _, command, seller, customer, product, _, amount, ids, *_ in st.events(
            "change_stock", "change_cart", "show_cart", "purchase_cart", "ship"):
        opened = sorted(o for o, (c, state) in orders.items() if c == customer and state == "CREATED")
        cart = opened[0] if opened and customer in st.customers else None
        pair = (product, seller)
        outcome = "OK"
        if command == "change_stock":
            if None in (*pair, amount) or pair not in stock or stock[pair] + amount < 0:
                outcome = "FAILED"
            else:
                move(seq, command, {pair: -amount})
        elif command == "change_cart":
            weight = st.weights.get(product)
            held = sum(a * st.weights[p] for (p, _), a in lines.get(cart, {}).items() if st.weights.get(p) is not None)
            if None in (*pair, amount) or customer not in st.customers or product not in st.weights:
                outcome = "FAILED"
            elif amount > 0:
                outcome = fits({pair: amount})
                if outcome == "OK":
                    outcome = "FAILED" if weight is None else "OVERWEIGHT" if held + amount * weight > 15 else "OK"
            if outcome == "OK":
                if cart is None:
                    cart = _cart_id(customer, seq)
                    orders[cart] = (customer, "CREATED")
                own = lines.setdefault(cart, {})
                if amount > 0 or pair in own:
                    own[pair] = own.get(pair, 0) + amount
                    if amount < 0 and own[pair] <= 0:
                        del own[pair]
        elif command == "show_cart":
            outcome = "OK" if cart else "FAILED"
        elif command == "purchase_cart":
            needs = lines.get(cart, {})
            outcome = fits(needs) if cart else "EMPTY_CART" if customer else "FAILED"
            if outcome == "OK":
                move(seq, command, needs)
                orders[cart] = (customer, "RECEIVED")
        else:
            needs = defaultdict(int)
            for order in ids or ():
                for own, units in lines.get(order, {}).items():
                    needs[own] += units
            known = ids is not None and all(order in orders for order in ids)
            outcome = "OK" if known and fits(needs) == "OK" else "FAILED"
            if outcome == "OK":
                move(seq, command, needs)
                for order in ids:
                    orders[order] = (orders[order][0], "SHIPPED")
        outcomes[seq] = outcome
    return outcomes, moves, stock, lines, orders


def seller_commands(st: Store):
    """All kinds of seller commands of the log, applied one at a time; outcomes by ``seq`` and the final sellers."""
    sellers, outcomes = dict(st.sellers), {}
    for seq, _, command, seller, _, _, plan, *_, credentials in st.events(
            "sign_up", "subscribe", "sign_in", "sign_out", "quit", "show_subscription"):
        count, current = sellers.get(seller, (None, None))
        cap = st.plans.get(current)
        outcome = "FAILED"
        if seller is None or command in ("sign_up", "subscribe") and plan is None or command == "sign_in" and credentials is None:
            pass
        elif command == "sign_up":
            if seller not in sellers and len(seller) <= 36 and plan in st.plans:
                sellers[seller], outcome = (0, plan), "OK"
        elif command == "sign_in":
            if seller not in sellers or not credentials:
                outcome = "SIGNIN_FAILED"
            elif cap is not None:
                outcome = "OK" if count < cap else "SESSIONS_FULL"
                sellers[seller] = (count + (outcome == "OK"), current)
        elif seller not in sellers:
            pass
        elif command == "subscribe":
            if plan in st.plans:
                outcome = "OK" if st.plans[plan] >= (cap or 0) else "PLAN_DOWNGRADE"
                sellers[seller] = (count, plan if outcome == "OK" else current)
        elif command == "show_subscription":
            outcome = "OK" if current in st.plans else "FAILED"
        elif count != 0:
            sellers[seller], outcome = (count - 1, current), "OK"
        outcomes[seq] = outcome
    return outcomes, sellers
