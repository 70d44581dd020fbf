-- Typed ticks of the capture; prices must fit decimal(18,8) without rounding.
WITH t AS (
  SELECT line_id, file_name, string_split(regexp_replace(line, '\r$', ''), ',') AS f FROM tick_lines)
SELECT line_id, file_name, f[1] AS type, f[2] AS product_id, f[3] AS side,
       CAST(f[4] AS DECIMAL(18, 8)) AS price,
       CASE WHEN regexp_full_match(f[5], '-?0*[0-9]{1,10}(\.[0-9]{1,8}0*)?') THEN CAST(f[5] AS DECIMAL(18, 8)) END AS size,
       TRY_CAST(f[6] || '+00' AS TIMESTAMPTZ) AS event_time
FROM t
WHERE len(f) >= 6 AND regexp_full_match(f[4], '-?0*[0-9]{1,10}(\.[0-9]{1,8}0*)?')
  AND regexp_full_match(f[6], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
  AND TRY_CAST(f[6] || '+00' AS TIMESTAMPTZ) IS NOT NULL
