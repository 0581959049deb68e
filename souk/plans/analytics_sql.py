"""Reference SQL (DuckDB dialect) stating what each analytics report returns."""

from souk.plans.sales_sql import NET_LINES_CTE, ORDER_LINES_CTE

MONTHLY_REVENUE = "WITH" + NET_LINES_CTE + """
SELECT CAST(year(order_time) AS INTEGER) AS year, CAST(month(order_time) AS INTEGER) AS month,
       CAST(sum(line_total) AS DECIMAL(38,2)) AS revenue,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(sum(amount) AS BIGINT) AS units
FROM net_lines GROUP BY 1, 2"""

CUSTOMER_LIFETIME_VALUE = "WITH" + NET_LINES_CTE + """
SELECT c.customer_id, CAST(count(DISTINCT l.order_id) AS BIGINT) AS orders,
       CAST(coalesce(sum(l.line_total), 0) AS DECIMAL(38,2)) AS total_spend,
       min(l.order_time) AS first_order, max(l.order_time) AS last_order
FROM customers c LEFT JOIN net_lines l ON l.customer_id = c.customer_id
GROUP BY c.customer_id"""

STATE_REVENUE = "WITH" + NET_LINES_CTE + """
SELECT c.state, CAST(count(DISTINCT c.customer_id) AS BIGINT) AS customers,
       CAST(sum(l.line_total) AS DECIMAL(38,2)) AS revenue
FROM net_lines l JOIN customers c ON c.customer_id = l.customer_id
GROUP BY c.state"""

SELLER_REVENUE = """
WITH lines AS (
    SELECT DISTINCT order_id, product_id, seller_id, amount FROM shopping_carts
    WHERE seller_id IS NOT NULL AND amount IS NOT NULL
)
SELECT l.seller_id, CAST(sum(l.amount) AS BIGINT) AS units,
       CAST(sum(l.amount * p.price) AS DECIMAL(38,2)) AS revenue,
       CAST(count(DISTINCT l.order_id) AS BIGINT) AS orders
FROM lines l
JOIN shop_orders o ON o.order_id = l.order_id
JOIN products p ON p.product_id = l.product_id
WHERE o.order_time IS NOT NULL AND o.status <> 'CANCELLED'
  AND o.order_id NOT IN (SELECT order_id FROM refunds)
GROUP BY l.seller_id"""

SHIPPING_DELAY_BY_MONTH = """
WITH d AS (
    SELECT year(order_time) AS y, month(order_time) AS m,
           epoch(shipping_time) - epoch(order_time) AS delay
    FROM shop_orders WHERE order_time IS NOT NULL AND shipping_time IS NOT NULL
)
SELECT CAST(y AS INTEGER) AS year, CAST(m AS INTEGER) AS month, CAST(count(*) AS BIGINT) AS shipped,
       avg(delay) / 3600.0 AS avg_delay_hours, max(delay) / 3600.0 AS max_delay_hours,
       CAST(count(*) FILTER (WHERE delay < 0) AS BIGINT) AS negative
FROM d GROUP BY y, m"""

REFUND_RATE_BY_CATEGORY = "WITH" + ORDER_LINES_CTE + """,
per AS (
    SELECT DISTINCT l.category_id, l.order_id FROM order_lines l
    WHERE l.category_id IN (SELECT category_id FROM product_category)
)
SELECT per.category_id, pc.name, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(*) FILTER (WHERE per.order_id IN (SELECT order_id FROM refunds)) AS BIGINT) AS refunded,
       count(*) FILTER (WHERE per.order_id IN (SELECT order_id FROM refunds)) / count(*) AS refund_rate
FROM per JOIN product_category pc ON pc.category_id = per.category_id
GROUP BY per.category_id, pc.name"""

REFUND_REASON_COUNTS = """
SELECT reason, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(count(DISTINCT order_id) FILTER (WHERE order_id IN (SELECT order_id FROM shop_orders)) AS BIGINT)
           AS known_orders
FROM refunds GROUP BY reason"""

PRODUCT_BASKET_PAIRS = "WITH" + NET_LINES_CTE + """
SELECT a.product_id AS product_a, b.product_id AS product_b,
       CAST(count(DISTINCT a.order_id) AS BIGINT) AS orders
FROM net_lines a JOIN net_lines b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2 ORDER BY orders DESC, product_a, product_b LIMIT 100"""

_PAIRS = """pairs AS (
    SELECT product_id, seller_id, min(stock_count) AS stock FROM stocks GROUP BY 1, 2
)"""

STOCK_VALUE_BY_SELLER = "WITH " + _PAIRS + """
SELECT s.seller_id, CAST(count(*) AS BIGINT) AS pairs, CAST(sum(s.stock) AS BIGINT) AS units,
       CAST(sum(s.stock * p.price) AS DECIMAL(38,2)) AS stock_value
FROM pairs s LEFT JOIN products p ON p.product_id = s.product_id
GROUP BY s.seller_id"""

OUT_OF_STOCK_PRODUCTS = "WITH " + _PAIRS + """,
per AS (SELECT product_id, count(*) AS sellers, sum(stock) AS total FROM pairs GROUP BY 1)
SELECT p.product_id, p.name, CAST(coalesce(per.sellers, 0) AS BIGINT) AS sellers,
       CAST(coalesce(per.total, 0) AS BIGINT) AS total_stock
FROM products p LEFT JOIN per ON per.product_id = p.product_id
WHERE coalesce(per.total, 0) <= 0"""

HOT_SELLER_LOAD = """
WITH c AS (SELECT seller_id, count(DISTINCT seq) AS n FROM commands
           WHERE seller_id IS NOT NULL GROUP BY 1),
l AS (SELECT seller_id, count(*) AS n FROM shopping_carts WHERE seller_id IS NOT NULL GROUP BY 1),
s AS (SELECT seller_id, count(*) AS n FROM stocks WHERE seller_id IS NOT NULL GROUP BY 1),
ids AS (SELECT seller_id FROM c UNION SELECT seller_id FROM l UNION SELECT seller_id FROM s),
total AS (SELECT count(DISTINCT seq) AS n FROM commands WHERE seller_id IS NOT NULL)
SELECT ids.seller_id, CAST(coalesce(c.n, 0) AS BIGINT) AS commands,
       CAST(coalesce(l.n, 0) AS BIGINT) AS cart_lines, CAST(coalesce(s.n, 0) AS BIGINT) AS stock_rows,
       coalesce(c.n, 0) / (SELECT n FROM total) AS command_share
FROM ids LEFT JOIN c USING (seller_id) LEFT JOIN l USING (seller_id) LEFT JOIN s USING (seller_id)"""

PLAN_DISTRIBUTION = """
WITH s AS (SELECT plan_id, count(*) AS n, sum(session_count) AS sessions FROM sellers GROUP BY 1)
SELECT coalesce(s.plan_id, p.plan_id) AS plan_id, p.name, CAST(coalesce(s.n, 0) AS BIGINT) AS sellers,
       CAST(coalesce(s.sessions, 0) AS BIGINT) AS sessions, p.max_parallel_sessions AS cap
FROM s FULL JOIN plans p ON p.plan_id = s.plan_id"""

LIST_PLANS = "SELECT plan_id, name, max_parallel_sessions FROM plans"

SELLER_SUBSCRIPTIONS = """
SELECT s.seller_id, s.plan_id, p.name, p.max_parallel_sessions
FROM sellers s JOIN plans p ON p.plan_id = s.plan_id"""

_OPEN_LINES = """lines AS (
    SELECT order_id, product_id, seller_id, CAST(sum(amount) AS BIGINT) AS amount
    FROM (SELECT DISTINCT order_id, product_id, seller_id, amount FROM shopping_carts
          WHERE amount IS NOT NULL
            AND order_id IN (SELECT order_id FROM shop_orders WHERE status = 'CREATED')) d
    GROUP BY 1, 2, 3
)"""

OPEN_CARTS = "WITH " + _OPEN_LINES + """,
cur AS (SELECT customer_id, min(order_id) AS order_id FROM shop_orders
        WHERE status = 'CREATED' AND customer_id IS NOT NULL GROUP BY 1)
SELECT c.customer_id, cur.order_id, l.seller_id, l.product_id, l.amount,
       CASE WHEN cur.order_id IS NULL THEN 'FAILED' ELSE 'OK' END AS outcome
FROM customers c LEFT JOIN cur ON cur.customer_id = c.customer_id
LEFT JOIN lines l ON l.order_id = cur.order_id"""

CART_WEIGHTS = """
WITH lines AS (
    SELECT DISTINCT order_id, product_id, seller_id, amount FROM shopping_carts WHERE amount IS NOT NULL
),
w AS (SELECT l.order_id, sum(l.amount * p.weight) AS weight
      FROM lines l JOIN products p ON p.product_id = l.product_id AND p.weight IS NOT NULL
      GROUP BY 1)
SELECT o.order_id, CAST(coalesce(w.weight, 0) AS DECIMAL(38,2)) AS weight
FROM shop_orders o LEFT JOIN w ON w.order_id = o.order_id
WHERE o.status = 'CREATED'"""

OVERSOLD_CART_LINES = "WITH " + _OPEN_LINES + ", " + _PAIRS + """
SELECT l.order_id, l.product_id, l.seller_id, l.amount, CAST(p.stock AS INTEGER) AS stock,
       CASE WHEN p.stock IS NULL THEN 'no_stock_row' ELSE 'short' END AS problem
FROM lines l LEFT JOIN pairs p ON p.product_id = l.product_id AND p.seller_id = l.seller_id
WHERE p.stock IS NULL OR l.amount > p.stock"""

CATEGORY_MONTHLY_REVENUE = "WITH" + NET_LINES_CTE + """
SELECT l.category_id, c.name AS category, CAST(year(order_time) AS INTEGER) AS year,
       CAST(month(order_time) AS INTEGER) AS month,
       CAST(sum(line_total) AS DECIMAL(38,2)) AS revenue, CAST(sum(amount) AS BIGINT) AS units,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders
FROM net_lines l JOIN product_category c ON c.category_id = l.category_id
GROUP BY 1, 2, 3, 4"""

CUSTOMER_COHORT_RETENTION = """
WITH p AS (
    SELECT customer_id, min(year(order_time) * 12 + month(order_time) - 1) AS first,
           max(year(order_time) * 12 + month(order_time) - 1) AS last, count(*) AS n
    FROM shop_orders WHERE order_time IS NOT NULL AND customer_id IS NOT NULL
    GROUP BY customer_id
)
SELECT CAST(first // 12 AS INTEGER) AS cohort_year, CAST(first % 12 + 1 AS INTEGER) AS cohort_month,
       CAST(count(*) AS BIGINT) AS customers,
       CAST(count(*) FILTER (WHERE last > first) AS BIGINT) AS returned,
       CAST(sum(n) AS BIGINT) AS orders
FROM p GROUP BY first"""


STOCK_COVER = """
WITH recent AS (
    SELECT order_id FROM shop_orders
    WHERE order_time > (SELECT max(order_time) FROM shop_orders) - INTERVAL 28 DAY AND status <> 'CANCELLED'
),
sold AS (
    SELECT product_id, seller_id, sum(amount) AS units
    FROM (SELECT DISTINCT order_id, product_id, seller_id, amount FROM shopping_carts)
    WHERE order_id IN (SELECT order_id FROM recent) GROUP BY 1, 2
),
pairs AS (SELECT product_id, seller_id, min(stock_count) AS stock FROM stocks GROUP BY 1, 2)
SELECT product_id, seller_id, stock, CAST(coalesce(units, 0) AS BIGINT) AS units_sold,
       CASE WHEN units > 0 THEN CAST(28 * greatest(stock, 0) AS DOUBLE) / units END AS days_left
FROM pairs LEFT JOIN sold USING (product_id, seller_id)"""
