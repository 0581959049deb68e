"""Reference SQL (DuckDB dialect) stating what the upload loaders return."""

# Data lines with one trailing carriage return dropped, empty lines skipped,
# their fields, and whether their upload's line 1 is the expected header.
_LINES = r"""
heads AS (
    SELECT upload_id, bool_or(coalesce(lower(h) = CASE target
               WHEN 'products' THEN 'product_id,name,category_id,weight,price'
               WHEN 'customers' THEN 'customer_id,name,surname,address,state,gender'
               WHEN 'product_category' THEN 'category_id,name' END, false)) AS header_good
    FROM (SELECT upload_id, target,
                 CASE WHEN suffix(h0, chr(13)) THEN h0[1:length(h0) - 1] ELSE h0 END AS h
          FROM (SELECT upload_id, target,
                       CASE WHEN prefix(line, chr(65279)) THEN line[2:] ELSE line END AS h0
                FROM catalog_uploads WHERE line_no = 1) a) b
    GROUP BY upload_id
),
lines AS (
    SELECT u.line_id, u.upload_id, u.target, u.line_no, coalesce(h.header_good, false) AS header_good,
           string_split(u.text, ',') AS f
    FROM (SELECT *, CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END AS text
          FROM catalog_uploads WHERE line_no <> 1) u
    LEFT JOIN heads h ON h.upload_id = u.upload_id
    WHERE u.text <> ''
)"""

_INT = r"'^[+-]?[0-9]+$'"
_DEC = r"'^[+-]?([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})$'"

_PRODUCTS = _LINES + f""",
p AS (
    SELECT l.*, len(f) = 5 AS count_ok,
           CASE WHEN regexp_full_match(f[3], {_INT}) THEN TRY_CAST(f[3] AS BIGINT) END AS cat,
           regexp_full_match(f[3], {_INT}) AS cat_is_int,
           CASE WHEN f[4] = '' THEN NULL
                WHEN regexp_full_match(f[4], {_DEC}) THEN TRY_CAST(f[4] AS DECIMAL(12,2)) END AS weight,
           CASE WHEN regexp_full_match(f[5], {_DEC}) THEN TRY_CAST(f[5] AS DECIMAL(12,2)) END AS price
    FROM lines l WHERE target = 'products'
),
pv AS (
    SELECT p.*, (SELECT count(*) FROM product_category c WHERE c.category_id = p.cat) > 0 AS known
    FROM p
),
product_lines AS (
    SELECT *, CASE WHEN NOT header_good THEN 'bad_header'
                   WHEN NOT count_ok THEN 'field_count'
                   WHEN cat_is_int AND NOT known THEN 'unknown_category'
                   WHEN NOT coalesce(length(f[1]) BETWEEN 1 AND 40 AND length(f[2]) BETWEEN 1 AND 512
                            AND known AND (f[4] = '' OR weight IS NOT NULL) AND price IS NOT NULL, false)
                        THEN 'bad_value' END AS reason
    FROM pv
)"""

LOAD_PRODUCT_UPLOADS = "WITH" + _PRODUCTS + """
SELECT upload_id, line_no, f[1] AS product_id, f[2] AS name, cat AS category_id, weight, price
FROM product_lines WHERE reason IS NULL"""

_CUSTOMERS = """,
customer_lines AS (
    SELECT *, CASE WHEN NOT header_good THEN 'bad_header'
                   WHEN len(f) <> 6 THEN 'field_count'
                   WHEN NOT coalesce(length(f[1]) BETWEEN 1 AND 40 AND length(f[2]) <= 64
                            AND length(f[3]) <= 64 AND f[4] <> '' AND length(f[5]) BETWEEN 1 AND 5
                            AND f[6] IN ('M', 'F', ''), false) THEN 'bad_value' END AS reason
    FROM lines WHERE target = 'customers'
)"""

LOAD_CUSTOMER_UPLOADS = "WITH" + _LINES + _CUSTOMERS + """
SELECT upload_id, line_no, f[1] AS customer_id, nullif(f[2], '') AS name, nullif(f[3], '') AS surname,
       f[4] AS address, f[5] AS state, nullif(f[6], '') AS gender
FROM customer_lines WHERE reason IS NULL"""

_CATEGORIES = f""",
category_lines AS (
    SELECT *, CASE WHEN regexp_full_match(f[1], {_INT}) THEN TRY_CAST(f[1] AS BIGINT) END AS cat,
           CASE WHEN NOT header_good THEN 'bad_header'
                WHEN len(f) <> 2 THEN 'field_count'
                WHEN NOT coalesce(regexp_full_match(f[1], {_INT}) AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
                         AND length(f[2]) BETWEEN 1 AND 512, false) THEN 'bad_value' END AS reason
    FROM lines WHERE target = 'product_category'
)"""

LOAD_CATEGORY_UPLOADS = "WITH" + _LINES + _CATEGORIES + """
SELECT upload_id, line_no, cat AS category_id, f[2] AS name
FROM category_lines WHERE reason IS NULL"""

UPLOAD_REJECTS = "WITH" + _PRODUCTS + _CUSTOMERS + _CATEGORIES + """
SELECT line_id, upload_id, target, line_no, 'bad_target' AS reason FROM lines
WHERE target IS NULL OR target NOT IN ('products', 'customers', 'product_category')
UNION ALL SELECT line_id, upload_id, target, line_no, reason FROM product_lines WHERE reason IS NOT NULL
UNION ALL SELECT line_id, upload_id, target, line_no, reason FROM customer_lines WHERE reason IS NOT NULL
UNION ALL SELECT line_id, upload_id, target, line_no, reason FROM category_lines WHERE reason IS NOT NULL"""

# Common table expressions other reference queries build on: ``heads`` and
# ``lines``, then the checked lines of each target with their ``reason``.
PRODUCT_LINES_CTE = _PRODUCTS
CUSTOMER_LINES_CTE = _CUSTOMERS
CATEGORY_LINES_CTE = _CATEGORIES
