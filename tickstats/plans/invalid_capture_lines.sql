-- Capture lines the statistics job cannot read, with the first failing check.
WITH t AS (
  SELECT line_id, file_name, line, regexp_replace(line, '\r$', '') AS txt FROM tick_lines),
f AS (SELECT *, string_split(txt, ',') AS f FROM t),
r AS (
  SELECT line_id, file_name, line,
    CASE WHEN txt = '' THEN 'blank'
         WHEN len(f) < 6 THEN 'too_few_fields'
         WHEN NOT regexp_full_match(f[4], '-?[0-9]+(\.[0-9]+)?') THEN 'bad_price'
         WHEN NOT regexp_full_match(f[6], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
              OR TRY_CAST(f[6] || '+00' AS TIMESTAMPTZ) IS NULL THEN 'bad_time'
    END AS reason
  FROM f)
SELECT line_id, file_name, reason, line FROM r WHERE reason IS NOT NULL
