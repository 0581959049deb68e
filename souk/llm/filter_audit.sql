-- Effect of five document filters at every step of every order, per language (DuckDB).
WITH RECURSIVE
texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
failures AS (
    SELECT t.doc_id, part,
           len(words) < 100 AS a,
           100 * list_unique(words) < 80 * len(words) AS b,
           100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 10 * length(text) AS c,
           regexp_matches(text, '[#$%&*|]') AS d,
           t.doc_id > min(t.doc_id) OVER (PARTITION BY text) AS e
    FROM texts t
),
judged AS (
    SELECT part,
           CASE WHEN a THEN 'A' ELSE '' END || CASE WHEN b THEN 'B' ELSE '' END || CASE WHEN c THEN 'C' ELSE '' END
           || CASE WHEN d THEN 'D' ELSE '' END || CASE WHEN e THEN 'E' ELSE '' END AS failed,
           coalesce(quality = 1, false) AS good, coalesce(toxic = 1, false) AS toxic
    FROM failures LEFT JOIN labels USING (doc_id)
),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter),
orders AS (
    SELECT '' AS filter_order
    UNION ALL
    SELECT filter_order || letter FROM orders, letters WHERE NOT contains(filter_order, letter)
),
steps AS (
    SELECT filter_order, step, substr(filter_order, step, 1) AS filter, substr(filter_order, 1, step - 1) AS earlier
    FROM orders, (SELECT unnest([1, 2, 3, 4, 5]) AS step) WHERE length(filter_order) = 5
),
counts AS (SELECT part, failed, good, toxic, count(*) AS n FROM judged GROUP BY ALL),
effects AS (
    SELECT part, filter_order, step, filter, failed, good, toxic, n,
           contains(failed, filter) AS fails,
           len(list_intersect(string_split(failed, ''), string_split(earlier, ''))) > 0 AND failed <> '' AND earlier <> '' AS gone
    FROM counts, steps
),
audit AS (
    SELECT part, filter_order, step, filter,
           coalesce(sum(n) FILTER (NOT gone AND NOT fails), 0)::BIGINT AS kept,
           coalesce(sum(n) FILTER (NOT gone AND fails), 0)::BIGINT AS removed,
           coalesce(sum(n) FILTER (gone AND fails), 0)::BIGINT AS redundant,
           coalesce(sum(n) FILTER (failed = filter), 0)::BIGINT AS unique_fails,
           coalesce(sum(n) FILTER (NOT gone AND fails AND good), 0)::BIGINT AS good_lost,
           coalesce(sum(n) FILTER (NOT gone AND fails AND toxic), 0)::BIGINT AS toxic_lost
    FROM effects GROUP BY ALL
)
SELECT part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
       (sum(removed) OVER (PARTITION BY part, filter))::BIGINT AS shapley
FROM audit
