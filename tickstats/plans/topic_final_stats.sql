-- Final statistics per product-side over the valid tick records.
WITH t AS (SELECT *, try(decode(value)) AS txt FROM topic_records WHERE topic = 'l2-ticks'),
f AS (SELECT *, string_split(txt, ',') AS f FROM t),
r AS (
  SELECT partition, "offset", timestamp, f,
    CASE WHEN value IS NULL THEN 'null_value'
         WHEN txt IS NULL THEN 'not_utf8'
         WHEN len(f) <> 6 THEN 'field_count'
         WHEN NOT (regexp_full_match(f[4], '-?0*[0-9]{1,10}(\.[0-9]{1,8}0*)?')
                   AND regexp_full_match(f[5], '-?0*[0-9]{1,10}(\.[0-9]{1,8}0*)?')) THEN 'bad_number'
         WHEN NOT regexp_full_match(f[6], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
              OR TRY_CAST(f[6] || '+00' AS TIMESTAMPTZ) IS NULL THEN 'bad_time'
    END AS reason
  FROM f),
st AS (
  SELECT partition, "offset", epoch_us(timestamp) AS o1, partition AS o2, "offset" AS o3, f[2] || '-' || f[3] AS category,
         TRY_CAST(f[6] || '+00' AS TIMESTAMPTZ) AS event_time, CAST(f[4] AS DECIMAL(38, 10)) AS price
  FROM r WHERE reason IS NULL),
s AS (
  SELECT *, row_number() OVER w AS idx, CAST(sum(price) OVER w AS DOUBLE) / row_number() OVER w AS mean
  FROM st
  WINDOW w AS (PARTITION BY category ORDER BY o1, o2, o3 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
m AS (
  SELECT *,
         list_filter(list(CASE WHEN idx > 1 THEN CAST(price AS DOUBLE) END) OVER w10, lambda x: x IS NOT NULL) AS components,
         CASE WHEN idx > 10 THEN CAST(sum(price) OVER w10 AS DOUBLE) / 10 END AS moving_average
  FROM s
  WINDOW w10 AS (PARTITION BY category ORDER BY o1, o2, o3 ROWS BETWEEN 9 PRECEDING AND CURRENT ROW))
SELECT category, partition AS last_partition, "offset" AS last_offset, event_time, CAST(idx AS BIGINT) AS idx, mean, moving_average
FROM (SELECT *, row_number() OVER (PARTITION BY category ORDER BY o1 DESC, o2 DESC, o3 DESC) AS rk FROM m) WHERE rk = 1
