-- Valid lines earlier than the latest time already seen for their product-side.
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
  SELECT line_id, category, event_time,
         max(event_time) OVER (PARTITION BY category ORDER BY line_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_seen
  FROM v)
SELECT line_id, category, event_time, max_seen, epoch_us(max_seen) - epoch_us(event_time) AS lag_us
FROM s WHERE event_time < max_seen
