"""Reference SQL (DuckDB dialect) for the catalogue merges, price refresh and store jobs."""

from souk.sources.uploads_sql import CATEGORY_LINES_CTE, CUSTOMER_LINES_CTE, PRODUCT_LINES_CTE

_ACCEPTED_PRODUCTS = """,
accepted AS (
    SELECT upload_id, line_no, f[1] AS product_id, f[2] AS name, cat AS category_id, weight, price
    FROM product_lines WHERE reason IS NULL
)"""

UPSERT_CATALOG_PRODUCTS = "WITH" + PRODUCT_LINES_CTE + _ACCEPTED_PRODUCTS + """,
latest AS (
    SELECT * FROM accepted
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY upload_id DESC, line_no DESC) = 1
)
SELECT product_id, name, category_id, weight, price FROM products
WHERE product_id NOT IN (SELECT product_id FROM latest)
UNION ALL
SELECT product_id, name, category_id, weight, price FROM latest"""

INSERT_CHECKED_PRODUCTS = "WITH" + PRODUCT_LINES_CTE + """,
per AS (
    SELECT upload_id, count(*) AS data_lines, count(reason) AS bad,
           count(f[1]) - count(DISTINCT f[1]) AS repeats,
           count(*) FILTER (WHERE f[1] IN (SELECT product_id FROM products)) AS clashes
    FROM product_lines GROUP BY upload_id
),
judged AS (
    SELECT u.upload_id, CAST(coalesce(p.data_lines, 0) AS BIGINT) AS data_lines,
           coalesce(h.header_good, false) AND coalesce(p.bad, 0) = 0
               AND coalesce(p.repeats, 0) = 0 AND coalesce(p.clashes, 0) = 0 AS accepted
    FROM (SELECT DISTINCT upload_id FROM catalog_uploads WHERE target = 'products') u
    LEFT JOIN heads h ON h.upload_id = u.upload_id
    LEFT JOIN per p ON p.upload_id = u.upload_id
)
SELECT upload_id, data_lines, accepted,
       CAST(CASE WHEN accepted THEN data_lines ELSE 0 END AS BIGINT) AS inserted
FROM judged"""

REFRESH_AVG_PRICES = "WITH" + PRODUCT_LINES_CTE + _ACCEPTED_PRODUCTS + """,
fresh AS (
    SELECT * FROM accepted WHERE product_id NOT IN (SELECT product_id FROM products)
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY upload_id, line_no) = 1
),
all_products AS (
    SELECT category_id, price FROM products UNION ALL SELECT category_id, price FROM fresh
)
SELECT category_id,
       CAST(CAST(sign(s) * ((2 * CAST(abs(s) * 100 AS HUGEINT) + n) // (2 * n)) AS DECIMAL(38,0)) / 100
            AS DECIMAL(10,2)) AS avg_price
FROM (SELECT category_id, sum(price) AS s, CAST(count(*) AS HUGEINT) AS n
      FROM all_products WHERE category_id IS NOT NULL GROUP BY category_id) x"""

WRITE_STORE_SNAPSHOT = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM {t}"
    for t in ("product_category", "products", "customers", "shop_orders", "shopping_carts",
              "refunds", "plans", "sellers", "stocks"))


def _merge_counts(table: str, key: str, columns: list[str], accepted: str) -> str:
    same = " AND ".join(f"l.{c} IS NOT DISTINCT FROM t.{c}" for c in columns)
    return f"""
SELECT '{table}' AS table_name,
       CAST((SELECT count(*) FROM {table}) AS BIGINT) AS rows_before,
       CAST((SELECT count(*) FROM latest_{table} WHERE {key} NOT IN (SELECT {key} FROM {table}))
            AS BIGINT) AS inserted,
       CAST((SELECT count(DISTINCT l.{key}) FROM latest_{table} l JOIN {table} t ON t.{key} = l.{key}
             WHERE NOT ({same})) AS BIGINT) AS updated,
       CAST((SELECT count(*) FROM {table}) + (SELECT count(*) FROM latest_{table}
             WHERE {key} NOT IN (SELECT {key} FROM {table})) AS BIGINT) AS rows_after"""


BUILD_CATALOG_STORE = ("WITH" + PRODUCT_LINES_CTE
                       + CUSTOMER_LINES_CTE + CATEGORY_LINES_CTE + """,
latest_products AS (
    SELECT f[1] AS product_id, f[2] AS name, cat AS category_id, weight, price
    FROM product_lines WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY f[1] ORDER BY upload_id DESC, line_no DESC) = 1
),
latest_customers AS (
    SELECT f[1] AS customer_id, nullif(f[2], '') AS name, nullif(f[3], '') AS surname,
           f[4] AS address, f[5] AS state, nullif(f[6], '') AS gender
    FROM customer_lines WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY f[1] ORDER BY upload_id DESC, line_no DESC) = 1
),
latest_product_category AS (
    SELECT cat AS category_id, f[2] AS name
    FROM category_lines WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY cat ORDER BY upload_id DESC, line_no DESC) = 1
)""" + "\nUNION ALL".join([
    _merge_counts("product_category", "category_id", ["category_id", "name"], ""),
    _merge_counts("customers", "customer_id",
                  ["customer_id", "name", "surname", "address", "state", "gender"], ""),
    _merge_counts("products", "product_id",
                  ["product_id", "name", "category_id", "weight", "price"], ""),
]))

# The registered cascade retires the plans with the highest plan id.
CASCADE_DELETE = """
WITH gone_plans AS (SELECT plan_id FROM plans WHERE plan_id = (SELECT max(plan_id) FROM plans)),
gone_sellers AS (SELECT seller_id FROM sellers WHERE plan_id IN (SELECT plan_id FROM gone_plans)),
flags AS (
    SELECT 'plans' AS t, coalesce(plan_id IN (SELECT plan_id FROM gone_plans), false) AS gone FROM plans
    UNION ALL SELECT 'sellers', coalesce(plan_id IN (SELECT plan_id FROM gone_plans), false) FROM sellers
    UNION ALL SELECT 'shopping_carts', coalesce(seller_id IN (SELECT seller_id FROM gone_sellers), false)
              FROM shopping_carts
    UNION ALL SELECT 'stocks', coalesce(seller_id IN (SELECT seller_id FROM gone_sellers), false) FROM stocks
    UNION ALL SELECT 'product_category', false FROM product_category
    UNION ALL SELECT 'products', false FROM products
    UNION ALL SELECT 'customers', false FROM customers
    UNION ALL SELECT 'shop_orders', false FROM shop_orders
    UNION ALL SELECT 'refunds', false FROM refunds
)
SELECT t AS table_name, CAST(count(*) FILTER (WHERE gone) AS BIGINT) AS rows_removed,
       CAST(count(*) FILTER (WHERE NOT gone) AS BIGINT) AS rows_left
FROM flags GROUP BY t"""


PRICE_UPDATE_IMPACT = f"""
WITH updated AS ({UPSERT_CATALOG_PRODUCTS}),
prices AS (
    SELECT product_id, p.price AS old_price, u.price AS new_price FROM products p FULL JOIN updated u USING (product_id)
),
amounts AS (
    SELECT order_id, product_id, sum(amount) AS amount
    FROM (SELECT DISTINCT * FROM shopping_carts WHERE amount IS NOT NULL) GROUP BY 1, 2
),
lines AS (
    SELECT order_time, amount * old_price AS before, amount * new_price AS after
    FROM amounts JOIN shop_orders USING (order_id) JOIN prices USING (product_id)
    WHERE order_time IS NOT NULL AND status <> 'CANCELLED' AND order_id NOT IN (SELECT order_id FROM refunds)
)
SELECT CAST(year(order_time) AS INTEGER) AS year, CAST(month(order_time) AS INTEGER) AS month,
       CAST(coalesce(sum(before), 0) AS DECIMAL(38,2)) AS revenue_before,
       CAST(coalesce(sum(after), 0) AS DECIMAL(38,2)) AS revenue_after,
       count(*) FILTER (WHERE before IS DISTINCT FROM after) AS changed_lines
FROM lines GROUP BY 1, 2"""

_MEAN_CENTS = "CAST(sign(s) * ((2 * CAST(abs(s) * 100 AS HUGEINT) + n) // (2 * n)) AS DECIMAL(38,0)) / 100"

CATEGORY_PRICE_HISTORY = "WITH" + PRODUCT_LINES_CTE + _ACCEPTED_PRODUCTS + f""",
fresh AS (
    SELECT * FROM accepted WHERE product_id NOT IN (SELECT product_id FROM products)
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY upload_id, line_no) = 1
),
changes AS (
    SELECT -1 AS upload_id, category_id, sum(price) AS s, count(*) AS n FROM products GROUP BY ALL
    UNION ALL SELECT upload_id, category_id, sum(price), count(*) FROM fresh GROUP BY ALL
),
totals AS (
    SELECT upload_id, category_id, sum(s) OVER w AS s, CAST(sum(n) OVER w AS HUGEINT) AS n
    FROM changes WHERE category_id IS NOT NULL WINDOW w AS (PARTITION BY category_id ORDER BY upload_id)
),
means AS (SELECT upload_id, category_id, n, CAST({_MEAN_CENTS} AS DECIMAL(12,2)) AS mean FROM totals),
runs AS (
    SELECT upload_id, category_id, CAST(n AS BIGINT) AS products, mean AS avg_price,
           lag(mean) OVER (PARTITION BY category_id ORDER BY upload_id) AS previous_avg_price FROM means
)
SELECT * FROM runs WHERE upload_id >= 0"""
