"""Reference SQL (DuckDB dialect) stating what each sales report returns.

The statements run over views named like the marketplace tables. They are the
specification the Spark plans in ``souk.plans.sales`` are tested against; they
are written for clarity, not speed.
"""

# Priced lines: one row per placed order and product, identical cart rows once.
ORDER_LINES_CTE = """
order_lines AS (
    SELECT a.order_id, o.customer_id, o.order_time, o.shipping_time, o.status,
           a.product_id, p.name AS product_name, p.category_id, a.amount, p.price,
           CAST(a.amount * p.price AS DECIMAL(38,2)) AS line_total
    FROM (SELECT order_id, product_id, CAST(sum(amount) AS BIGINT) AS amount
          FROM (SELECT DISTINCT order_id, product_id, seller_id, amount
                FROM shopping_carts WHERE amount IS NOT NULL) d
          GROUP BY order_id, product_id) a
    JOIN shop_orders o ON o.order_id = a.order_id AND o.order_time IS NOT NULL
    JOIN products p ON p.product_id = a.product_id
)"""

# Priced lines of orders that are neither cancelled (exact text) nor refunded.
NET_LINES_CTE = ORDER_LINES_CTE + """,
net_lines AS (
    SELECT * FROM order_lines
    WHERE status <> 'CANCELLED' AND order_id NOT IN (SELECT order_id FROM refunds)
)"""

ORDER_LINES = "WITH" + ORDER_LINES_CTE + "\nSELECT * FROM order_lines"

REFUNDED_SPEND = "WITH" + ORDER_LINES_CTE + """
SELECT c.customer_id, c.gender, CAST(sum(l.line_total) AS DECIMAL(38,2)) AS total
FROM order_lines l JOIN customers c ON c.customer_id = l.customer_id
WHERE l.status = 'COMPLETED' AND l.order_id IN (SELECT order_id FROM refunds)
GROUP BY c.customer_id, c.gender"""

MONTHLY_TOP_ORDERS = "WITH" + ORDER_LINES_CTE + """,
v AS (
    SELECT order_id, customer_id, CAST(year(order_time) AS INTEGER) AS year,
           CAST(month(order_time) AS INTEGER) AS month, sum(line_total) AS cart_total
    FROM order_lines GROUP BY order_id, customer_id, year(order_time), month(order_time)
)
SELECT customer_id, year, month, CAST(cart_total AS DECIMAL(38,2)) AS cart_total
FROM v
WHERE cart_total = (SELECT max(cart_total) FROM v v2 WHERE v2.year = v.year AND v2.month = v.month)"""

FRAUD_CATEGORIES = "WITH" + ORDER_LINES_CTE + """,
c AS (
    SELECT pc.name, count(*) AS fraud_count
    FROM order_lines l JOIN product_category pc ON pc.category_id = l.category_id
    WHERE l.order_id IN (SELECT order_id FROM refunds WHERE reason = 'FRAUD_SUSPICION')
    GROUP BY pc.name
),
t AS (SELECT *, ntile(4) OVER (ORDER BY fraud_count DESC, name ASC) AS tile FROM c)
SELECT name, CAST(fraud_count AS BIGINT) AS fraud_count FROM t WHERE tile = 1"""

TOP_WEEKDAYS = "WITH" + NET_LINES_CTE + """,
daily AS (SELECT CAST(order_time AS DATE) AS day, sum(line_total) AS revenue
          FROM net_lines GROUP BY 1),
wk AS (SELECT isodow(day) AS iso, avg(CAST(revenue AS DOUBLE)) AS avg_daily_revenue
       FROM daily GROUP BY 1)
SELECT CASE iso WHEN 1 THEN 'Monday' WHEN 2 THEN 'Tuesday' WHEN 3 THEN 'Wednesday'
                WHEN 4 THEN 'Thursday' WHEN 5 THEN 'Friday' WHEN 6 THEN 'Saturday'
                WHEN 7 THEN 'Sunday' END AS weekday,
       avg_daily_revenue
FROM wk ORDER BY avg_daily_revenue DESC, iso LIMIT 3"""

CATEGORY_PAIRS = "WITH" + NET_LINES_CTE + """,
per AS (
    SELECT l.order_id, l.category_id, pc.name, count(*) AS n
    FROM net_lines l JOIN product_category pc ON pc.category_id = l.category_id
    GROUP BY l.order_id, l.category_id, pc.name
),
pairs AS (
    SELECT a.category_id AS a_id, b.category_id AS b_id, a.name AS a_name, b.name AS b_name,
           sum(a.n * b.n) AS total
    FROM per a JOIN per b ON a.order_id = b.order_id AND a.category_id < b.category_id
    GROUP BY a.category_id, b.category_id, a.name, b.name
)
SELECT least(a_name, b_name) AS category1, greatest(a_name, b_name) AS category2,
       CAST(total AS BIGINT) AS total_value
FROM pairs ORDER BY total_value DESC, category1, category2 LIMIT 10"""

CATEGORY_BEST_SELLERS = "WITH" + ORDER_LINES_CTE + """,
u AS (
    SELECT l.category_id, pc.name, l.product_id, sum(l.amount) AS total
    FROM order_lines l JOIN product_category pc ON pc.category_id = l.category_id
    GROUP BY l.category_id, pc.name, l.product_id
),
w AS (SELECT * FROM u WHERE total = (SELECT max(total) FROM u u2 WHERE u2.category_id = u.category_id))
SELECT name, product_id, CAST(total AS BIGINT) AS total_ordered,
       CAST(total - lag(total) OVER (ORDER BY total DESC, product_id) AS BIGINT) AS diff_with_previous
FROM w"""

_GENDER_MONTH_CUBE_BODY = """
SELECT gender, month, CAST(sum(line_total) AS DECIMAL(38,2)) AS cart_total,
       CAST(grouping_id(gender, month) AS INTEGER) AS grouping_id
FROM (SELECT c.gender, monthname(l.order_time) AS month, l.line_total
      FROM order_lines l JOIN customers c ON c.customer_id = l.customer_id) x
GROUP BY CUBE (gender, month)"""

GENDER_MONTH_CUBE = "WITH" + ORDER_LINES_CTE + _GENDER_MONTH_CUBE_BODY

_MONTHS = ("january", "february", "march", "april", "may", "june", "july", "august",
           "september", "october", "november", "december")

GENDER_MONTH_PIVOT = "WITH" + ORDER_LINES_CTE + """,
cube AS (""" + _GENDER_MONTH_CUBE_BODY + """),
r AS (
    SELECT CASE WHEN grouping_id = 2 THEN NULL ELSE gender END AS gender,
           grouping_id = 2 AS is_total, lower(month) AS m, cart_total
    FROM cube WHERE grouping_id IN (0, 2)
)
SELECT gender, is_total, """ + ",\n       ".join(
    f"CAST(max(CASE WHEN m = '{m}' THEN cart_total END) AS DECIMAL(38,2)) AS {m}"
    for m in _MONTHS) + """
FROM r GROUP BY gender, is_total"""

DAMAGE_REFUND_RANKING = "WITH" + ORDER_LINES_CTE + """,
d AS (
    SELECT product_id, product_name, category_id, count(*) AS n
    FROM order_lines
    WHERE order_id IN (SELECT order_id FROM refunds WHERE reason = 'DAMAGED_DELIVERY')
    GROUP BY product_id, product_name, category_id
)
SELECT pc.name AS category, d.product_name, CAST(d.n AS BIGINT) AS refund_orders,
       CAST(rank() OVER (PARTITION BY d.category_id ORDER BY d.n DESC) AS INTEGER) AS product_rank
FROM d JOIN product_category pc ON pc.category_id = d.category_id"""

ORDERS_BY_STATUS = "SELECT * FROM shop_orders WHERE status = 'CANCELLED'"

CUSTOMER_ORDER_VIEW = "WITH" + ORDER_LINES_CTE + """
SELECT c.customer_id, c.name, c.surname, l.order_id, l.order_time, l.shipping_time, l.status,
       l.product_id, l.product_name, l.amount, l.price
FROM order_lines l JOIN customers c ON c.customer_id = l.customer_id"""
