-- The (event_time, mean, moving_average) series of every category and run.
WITH t AS (SELECT line_id, path, regexp_replace(line, '\r$', '') AS txt FROM result_lines),
g AS (
  SELECT line_id, string_split(path, '/')[2] AS run,
         regexp_extract(txt, '^\(([^,]*),([^,]*),([^,]*),([^,]*),\(([^)]*)\),([^,]*),([^,]*)\)$',
                        ['category', 'mean', 'time', 'idx', 'buf', 'ma', 'clock']) AS m
  FROM t
  WHERE regexp_full_match(txt, '\(([^,]*),([^,]*),([^,]*),([^,]*),\(([^)]*)\),([^,]*),([^,]*)\)')),
r AS (
  SELECT line_id, run, m.category AS category,
         TRY_CAST(m.time || '+00' AS TIMESTAMPTZ) AS event_time,
         TRY_CAST(m.idx AS BIGINT) AS idx, TRY_CAST(m.mean AS DOUBLE) AS mean,
         CASE WHEN TRY_CAST(m.ma AS DOUBLE) <> -1 THEN TRY_CAST(m.ma AS DOUBLE) END AS moving_average,
         TRY_CAST(m.clock AS DOUBLE) AS clock_seconds
  FROM g)
SELECT category, run, line_id, event_time, mean, moving_average FROM r
