"""Reference SQL (DuckDB dialect) stating what the integrity checks return."""

ROW_RULE_VIOLATIONS = """
SELECT 'products' AS table_name, CAST(product_id AS VARCHAR) AS row_key, rule FROM (
    SELECT product_id, 'product_id_length' AS rule FROM products WHERE length(product_id) > 40
    UNION ALL SELECT product_id, 'name_length' FROM products WHERE length(name) > 512) x
UNION ALL
SELECT 'customers', customer_id, rule FROM (
    SELECT customer_id, 'customer_id_length' AS rule FROM customers WHERE length(customer_id) > 40
    UNION ALL SELECT customer_id, 'name_length' FROM customers WHERE length(name) > 64
    UNION ALL SELECT customer_id, 'surname_length' FROM customers WHERE length(surname) > 64
    UNION ALL SELECT customer_id, 'state_length' FROM customers WHERE length(state) > 5
    UNION ALL SELECT customer_id, 'gender_value' FROM customers WHERE gender NOT IN ('M', 'F')) x
UNION ALL
SELECT 'shop_orders', order_id, rule FROM (
    SELECT order_id, 'order_id_length' AS rule FROM shop_orders WHERE length(order_id) > 40
    UNION ALL SELECT order_id, 'status_length' FROM shop_orders WHERE length(status) > 24) x
UNION ALL
SELECT 'shopping_carts', order_id, rule FROM (
    SELECT order_id, 'amount_null' AS rule FROM shopping_carts WHERE amount IS NULL
    UNION ALL SELECT order_id, 'amount_positive' FROM shopping_carts WHERE amount <= 0
    UNION ALL SELECT order_id, 'seller_id_length' FROM shopping_carts WHERE length(seller_id) > 36) x
UNION ALL
SELECT 'refunds', order_id, 'reason_length' FROM refunds WHERE length(reason) > 50
UNION ALL
SELECT 'sellers', seller_id, rule FROM (
    SELECT seller_id, 'seller_id_length' AS rule FROM sellers WHERE length(seller_id) > 36
    UNION ALL SELECT seller_id, 'session_count_negative' FROM sellers WHERE session_count < 0) x
UNION ALL
SELECT 'stocks', product_id, 'stock_count_negative' FROM stocks WHERE stock_count < 0"""


def _dups(table: str, key: list[str]) -> str:
    cols = ", ".join(key)
    present = " AND ".join(f"{k} IS NOT NULL" for k in key)
    text = " || '|' || ".join(f"CAST({k} AS VARCHAR)" for k in key)
    return f"""
SELECT '{table}' AS table_name, {text} AS key_value, CAST(count(*) AS BIGINT) AS copies,
       count(DISTINCT t) = 1 AS identical
FROM {table} t WHERE {present} GROUP BY {cols} HAVING count(*) > 1"""


DUPLICATE_KEYS = "\nUNION ALL".join([
    _dups("product_category", ["category_id"]),
    _dups("products", ["product_id"]),
    _dups("customers", ["customer_id"]),
    _dups("shop_orders", ["order_id"]),
    _dups("refunds", ["order_id"]),
    _dups("plans", ["plan_id"]),
    _dups("sellers", ["seller_id"]),
    _dups("stocks", ["product_id", "seller_id"]),
    _dups("shopping_carts", ["order_id", "product_id", "seller_id"]),
])


def _orphans(child: str, col: str, parent: str, pcol: str) -> str:
    return f"""
SELECT '{child}' AS child_table, '{col}' AS child_column, CAST({col} AS VARCHAR) AS value,
       CAST(count(*) AS BIGINT) AS rows
FROM {child} WHERE {col} IS NOT NULL
  AND {col} NOT IN (SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL)
GROUP BY {col}"""


ORPHAN_REFERENCES = "\nUNION ALL".join([
    _orphans("products", "category_id", "product_category", "category_id"),
    _orphans("shop_orders", "customer_id", "customers", "customer_id"),
    _orphans("shopping_carts", "order_id", "shop_orders", "order_id"),
    _orphans("shopping_carts", "product_id", "products", "product_id"),
    _orphans("shopping_carts", "seller_id", "sellers", "seller_id"),
    _orphans("refunds", "order_id", "shop_orders", "order_id"),
    _orphans("sellers", "plan_id", "plans", "plan_id"),
    _orphans("stocks", "product_id", "products", "product_id"),
    _orphans("stocks", "seller_id", "sellers", "seller_id"),
])

SESSION_CAP_BREACHES = """
SELECT s.seller_id, s.plan_id, s.session_count, p.max_parallel_sessions AS cap,
       CASE WHEN p.plan_id IS NULL THEN 'unknown_plan' ELSE 'over_cap' END AS problem
FROM sellers s LEFT JOIN plans p ON p.plan_id = s.plan_id
WHERE p.plan_id IS NULL OR s.session_count > p.max_parallel_sessions"""

STATUS_VALUE_AUDIT = """
SELECT status, CAST(count(*) AS BIGINT) AS orders FROM shop_orders
WHERE status NOT IN ('CREATED', 'RECEIVED', 'SHIPPED', 'COMPLETED', 'CANCELLED')
GROUP BY status"""

SHIPPING_BEFORE_ORDER = """
SELECT order_id, customer_id, status, order_time, shipping_time,
       CAST(floor((epoch_us(order_time) - epoch_us(shipping_time)) / 1000000) AS BIGINT) AS gap_seconds
FROM shop_orders
WHERE order_time IS NOT NULL AND shipping_time IS NOT NULL AND shipping_time < order_time"""

EMPTY_PLACED_ORDERS = """
SELECT order_id, customer_id, status, order_time FROM shop_orders
WHERE order_time IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shopping_carts)"""

MULTI_OPEN_CARTS = """
SELECT customer_id, CAST(count(*) AS BIGINT) AS open_carts, min(order_id) AS current_order_id
FROM shop_orders WHERE status = 'CREATED' AND customer_id IS NOT NULL
GROUP BY customer_id HAVING count(*) >= 2"""

GUARD_CART_AMOUNTS = """
SELECT order_id, product_id, seller_id, amount,
       CASE WHEN amount IS NULL THEN 'null_amount' WHEN amount <= 0 THEN 'non_positive'
            ELSE 'ok' END AS verdict
FROM shopping_carts"""

# Exact mean price per category, rounded half away from zero in whole cents.
CATEGORY_AVG_PRICES = """
SELECT category_id,
       CAST(CAST(sign(s) * ((2 * CAST(abs(s) * 100 AS HUGEINT) + n) // (2 * n)) AS DECIMAL(38,0)) / 100
            AS DECIMAL(10,2)) AS avg_price
FROM (SELECT category_id, sum(price) AS s, CAST(count(*) AS HUGEINT) AS n
      FROM products WHERE category_id IS NOT NULL GROUP BY category_id) x"""
