"""Reference SQL (DuckDB dialect) for the command-log checks."""

COMMAND_LOG_INTAKE = """
SELECT seq, any_value(ts) AS ts, any_value(command) AS command,
       coalesce(bool_and(CASE command
           WHEN 'sign_up' THEN seller_id IS NOT NULL AND plan_id IS NOT NULL
           WHEN 'sign_in' THEN seller_id IS NOT NULL AND credentials_ok IS NOT NULL
           WHEN 'sign_out' THEN seller_id IS NOT NULL
           WHEN 'quit' THEN seller_id IS NOT NULL
           WHEN 'show_subscription' THEN seller_id IS NOT NULL
           WHEN 'subscribe' THEN seller_id IS NOT NULL AND plan_id IS NOT NULL
           WHEN 'change_stock' THEN seller_id IS NOT NULL AND product_id IS NOT NULL AND amount IS NOT NULL
           WHEN 'change_cart' THEN customer_id IS NOT NULL AND product_id IS NOT NULL
                                   AND seller_id IS NOT NULL AND amount IS NOT NULL
           WHEN 'show_cart' THEN customer_id IS NOT NULL
           WHEN 'purchase_cart' THEN customer_id IS NOT NULL
           WHEN 'ship' THEN order_ids IS NOT NULL
           WHEN 'show_plans' THEN true
           ELSE false END), false) AS valid,
       CAST(count(*) AS BIGINT) AS copies
FROM commands GROUP BY seq"""

LATE_COMMANDS = """
WITH d AS (SELECT DISTINCT seq, ts, command FROM commands),
r AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
      FROM d)
SELECT seq, command, ts,
       CAST(floor((epoch_us(latest) - epoch_us(ts)) / 1000000) AS BIGINT) AS lateness_seconds
FROM r WHERE ts < latest"""

REGISTER_SELLERS = """
WITH ev AS (SELECT DISTINCT seq, seller_id, plan_id FROM commands WHERE command = 'sign_up'),
valid AS (
    SELECT * FROM ev
    WHERE seller_id IS NOT NULL AND length(seller_id) <= 36
      AND plan_id IN (SELECT plan_id FROM plans)
      AND seller_id NOT IN (SELECT seller_id FROM sellers)
),
first_valid AS (SELECT seller_id, min(seq) AS seq FROM valid GROUP BY seller_id)
SELECT ev.seq, ev.seller_id, CASE WHEN f.seq IS NOT NULL THEN 'OK' ELSE 'FAILED' END AS outcome
FROM ev LEFT JOIN first_valid f ON f.seq = ev.seq"""

# Sessions stepped one event at a time per seller with a recursive query.
_SESSION_STEPS = """
ev AS (SELECT DISTINCT seq, ts, command, seller_id, credentials_ok FROM commands
       WHERE command IN ('sign_in', 'sign_out', 'quit')),
k AS (
    SELECT e.seq, e.ts, e.command, e.seller_id, e.credentials_ok, p.max_parallel_sessions AS cap,
           row_number() OVER (PARTITION BY e.seller_id ORDER BY e.seq) AS rn
    FROM ev e JOIN sellers s ON s.seller_id = e.seller_id LEFT JOIN plans p ON p.plan_id = s.plan_id
),
steps(seller_id, rn, seq, outcome, cnt) AS (
    SELECT seller_id, 0, CAST(NULL AS BIGINT), CAST(NULL AS VARCHAR), session_count FROM sellers
    WHERE seller_id IN (SELECT seller_id FROM k)
    UNION ALL
    SELECT k.seller_id, k.rn, k.seq,
           CASE WHEN k.command = 'sign_in' THEN
                    CASE WHEN k.credentials_ok IS NOT TRUE THEN 'SIGNIN_FAILED'
                         WHEN k.cap IS NULL THEN 'FAILED'
                         WHEN s.cnt < k.cap THEN 'OK' ELSE 'SESSIONS_FULL' END
                ELSE CASE WHEN s.cnt = 0 THEN 'FAILED' ELSE 'OK' END END,
           CASE WHEN k.command = 'sign_in' AND k.credentials_ok IS TRUE AND k.cap IS NOT NULL
                     AND s.cnt < k.cap THEN s.cnt + 1
                WHEN k.command <> 'sign_in' AND s.cnt <> 0 THEN s.cnt - 1
                ELSE s.cnt END
    FROM steps s JOIN k ON k.seller_id = s.seller_id AND k.rn = s.rn + 1
),
session_outcomes AS (
    SELECT seq, seller_id, outcome, CAST(cnt AS INTEGER) AS session_count FROM steps WHERE rn > 0
    UNION ALL
    SELECT seq, seller_id, CASE WHEN command = 'sign_in' THEN 'SIGNIN_FAILED' ELSE 'FAILED' END,
           CAST(NULL AS INTEGER)
    FROM ev WHERE seller_id IS NULL OR seller_id NOT IN (SELECT seller_id FROM sellers)
)"""

ADMIT_SESSIONS = "WITH RECURSIVE" + _SESSION_STEPS + "\nSELECT * FROM session_outcomes"

SESSION_TIMELINE = "WITH RECURSIVE" + _SESSION_STEPS + """
SELECT o.seller_id, date_trunc('hour', ev.ts) AS hour, CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE o.outcome = 'OK') AS BIGINT) AS ok_events,
       CAST(arg_max(o.session_count, o.seq) AS INTEGER) AS last_count
FROM session_outcomes o JOIN ev ON ev.seq = o.seq
WHERE o.seller_id IN (SELECT seller_id FROM sellers)
GROUP BY 1, 2"""

ADJUST_STOCK = """
WITH RECURSIVE ev AS (SELECT DISTINCT seq, product_id, seller_id, amount FROM commands
                      WHERE command = 'change_stock'),
pairs AS (SELECT product_id, seller_id, min(stock_count) AS stock FROM stocks GROUP BY 1, 2),
k AS (
    SELECT e.*, row_number() OVER (PARTITION BY e.product_id, e.seller_id ORDER BY e.seq) AS rn
    FROM ev e JOIN pairs p ON p.product_id = e.product_id AND p.seller_id = e.seller_id
),
steps(product_id, seller_id, rn, seq, outcome, stock) AS (
    SELECT product_id, seller_id, 0, CAST(NULL AS BIGINT), CAST(NULL AS VARCHAR), stock FROM pairs
    WHERE (product_id, seller_id) IN (SELECT (product_id, seller_id) FROM k)
    UNION ALL
    SELECT k.product_id, k.seller_id, k.rn, k.seq,
           CASE WHEN k.amount IS NULL OR s.stock + k.amount < 0 THEN 'FAILED' ELSE 'OK' END,
           CASE WHEN k.amount IS NULL OR s.stock + k.amount < 0 THEN s.stock
                ELSE s.stock + k.amount END
    FROM steps s JOIN k ON k.product_id = s.product_id AND k.seller_id = s.seller_id
                       AND k.rn = s.rn + 1
)
SELECT seq, product_id, seller_id, outcome, CAST(stock AS INTEGER) AS stock_count
FROM steps WHERE rn > 0
UNION ALL
SELECT e.seq, e.product_id, e.seller_id, 'FAILED', CAST(NULL AS INTEGER)
FROM ev e LEFT JOIN pairs p ON p.product_id = e.product_id AND p.seller_id = e.seller_id
WHERE p.stock IS NULL"""

CHANGE_PLANS = """
WITH RECURSIVE ev AS (SELECT DISTINCT seq, seller_id, plan_id FROM commands WHERE command = 'subscribe'),
k AS (
    SELECT e.*, row_number() OVER (PARTITION BY e.seller_id ORDER BY e.seq) AS rn
    FROM ev e WHERE e.seller_id IN (SELECT seller_id FROM sellers)
),
steps(seller_id, rn, seq, outcome, plan) AS (
    SELECT seller_id, 0, CAST(NULL AS BIGINT), CAST(NULL AS VARCHAR), plan_id FROM sellers
    WHERE seller_id IN (SELECT seller_id FROM k)
    UNION ALL
    SELECT k.seller_id, k.rn, k.seq,
           CASE WHEN np.plan_id IS NULL THEN 'FAILED'
                WHEN np.max_parallel_sessions >= coalesce(cp.max_parallel_sessions, 0) THEN 'OK'
                ELSE 'PLAN_DOWNGRADE' END,
           CASE WHEN np.plan_id IS NOT NULL
                     AND np.max_parallel_sessions >= coalesce(cp.max_parallel_sessions, 0)
                THEN k.plan_id ELSE s.plan END
    FROM steps s JOIN k ON k.seller_id = s.seller_id AND k.rn = s.rn + 1
    LEFT JOIN plans np ON np.plan_id = k.plan_id
    LEFT JOIN plans cp ON cp.plan_id = s.plan
)
SELECT seq, seller_id, outcome, plan AS plan_id FROM steps WHERE rn > 0
UNION ALL
SELECT seq, seller_id, 'FAILED', CAST(NULL AS BIGINT) FROM ev
WHERE seller_id IS NULL OR seller_id NOT IN (SELECT seller_id FROM sellers)"""
