-- Tick records failing strict decoding, with the first failing check.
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
  FROM f)
SELECT partition, "offset", reason FROM r WHERE reason IS NOT NULL
