-- Product-sides in first-seen order with their valid line counts.
WITH t AS (
  SELECT line_id, file_name, string_split(regexp_replace(line, '\r$', ''), ',') AS f FROM tick_lines),
v AS (
  SELECT line_id, file_name, f[1] AS type, f[2] AS product_id, f[3] AS side, f[4] AS price_text, f[5] AS size_text,
         f[2] || '-' || f[3] AS category,
         TRY_CAST(f[6] || '+00' AS TIMESTAMPTZ) AS event_time,
         CAST(f[4] AS DECIMAL(38, 10)) AS price
  FROM t
  WHERE len(f) >= 6 AND regexp_full_match(f[4], '-?[0-9]+(\.[0-9]+)?')
    AND regexp_full_match(f[6], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
    AND TRY_CAST(f[6] || '+00' AS TIMESTAMPTZ) IS NOT NULL),
g AS (SELECT category, min(line_id) AS first_line_id, count(*) AS n_lines FROM v GROUP BY category)
SELECT category, CAST(row_number() OVER (ORDER BY first_line_id) AS BIGINT) AS ordinal, first_line_id, n_lines FROM g
