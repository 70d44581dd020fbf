-- Global running count and mean of the valid series values.
WITH t AS (SELECT line_id, string_split(line, ',') AS f FROM numeric_series),
v AS (
  SELECT line_id, CAST(trim(f[2]) AS DECIMAL(38, 10)) AS value
  FROM t
  WHERE len(f) >= 2 AND regexp_full_match(trim(f[2]), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
    AND isfinite(CAST(trim(f[2]) AS DOUBLE)))
SELECT line_id, row_number() OVER w AS idx, CAST(sum(value) OVER w AS DOUBLE) / row_number() OVER w AS mean
FROM v WINDOW w AS (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
