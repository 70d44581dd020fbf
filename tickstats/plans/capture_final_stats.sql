-- The last per-line statistics row of each product-side.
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
s AS (
  SELECT line_id, category, event_time, price,
         row_number() OVER w AS idx,
         CAST(sum(price) OVER w AS DOUBLE) / row_number() OVER w AS mean
  FROM v
  WINDOW w AS (PARTITION BY category ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
m AS (
  SELECT *,
         list_filter(list(CASE WHEN idx > 1 THEN CAST(price AS DOUBLE) END) OVER w10, lambda x: x IS NOT NULL) AS components,
         CASE WHEN idx > 10 THEN CAST(sum(price) OVER w10 AS DOUBLE) / 10 END AS moving_average
  FROM s
  WINDOW w10 AS (PARTITION BY category ORDER BY line_id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW))
SELECT category, line_id AS last_line_id, event_time, CAST(idx AS BIGINT) AS idx, mean, components, moving_average
FROM (SELECT *, row_number() OVER (PARTITION BY category ORDER BY line_id DESC) AS rk FROM m)
WHERE rk = 1
