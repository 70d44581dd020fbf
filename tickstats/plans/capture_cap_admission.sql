-- Ticks before each counted frame and whether the 741,023-tick cap admits it.
WITH f AS (
  SELECT frame_id, received_at, payload, CASE WHEN json_valid(payload) THEN payload END AS j
  FROM feed_frames),
o AS (
  SELECT frame_id, received_at, payload, coalesce(json_type(j) = 'OBJECT', false) AS parsed,
         CASE WHEN json_type(j) = 'OBJECT' THEN j END AS obj
  FROM f),
d AS (
  SELECT frame_id, received_at, payload, parsed,
    CASE WHEN json_type(obj, '$.type') = 'VARCHAR' THEN json_extract_string(obj, '$.type') END AS type,
    CASE WHEN json_type(obj, '$.product_id') = 'VARCHAR' THEN json_extract_string(obj, '$.product_id') END AS product_id,
    CASE WHEN json_type(obj, '$.time') = 'VARCHAR' THEN json_extract_string(obj, '$.time') END AS time,
    coalesce(json_type(obj, '$.changes') = 'ARRAY', false) AS changes_is_list,
    CASE WHEN json_type(obj, '$.changes') = 'ARRAY' THEN json_extract(obj, '$.changes[*]') END AS entries
  FROM o),
c AS (
  SELECT *,
    coalesce(list_bool_and(list_transform(entries, lambda e:
        json_type(e) = 'ARRAY' AND json_array_length(e) >= 3
        AND coalesce(list_bool_and(list_transform(json_extract(e, '$[*]'), lambda i: json_type(i) = 'VARCHAR')), false))), true)
      AS entries_ok
  FROM d),
r AS (
  SELECT *,
    CASE WHEN NOT parsed THEN 'not_json'
         WHEN type = 'l2update' AND (product_id IS NULL OR NOT changes_is_list OR time IS NULL) THEN 'missing_field'
         WHEN type = 'l2update' AND NOT entries_ok THEN 'bad_change'
    END AS reason
  FROM c),
counted AS (
  SELECT frame_id, product_id, time, entries FROM r
  WHERE type = 'l2update' AND reason IS NULL AND product_id IN ('ETH-USD', 'ETH-EUR')),
ticks AS (
  SELECT frame_id, CAST(i - 1 AS INTEGER) AS pos, product_id,
         json_extract_string(entries[i], '$[0]') AS side, json_extract_string(entries[i], '$[1]') AS price_text,
         json_extract_string(entries[i], '$[2]') AS size_text, replace(replace(time, 'T', ' '), 'Z', '') AS time_text
  FROM counted, range(1, len(entries) + 1) AS g(i)),
lines AS (
  SELECT *, 'l2update,' || product_id || ',' || side || ',' || price_text || ',' || size_text || ',' || time_text AS line
  FROM ticks),
cap AS (
  SELECT frame_id, CAST(len(entries) AS BIGINT) AS n_ticks,
         CAST(coalesce(sum(len(entries)) OVER (ORDER BY frame_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS ticks_before
  FROM counted)
SELECT frame_id, n_ticks, ticks_before, ticks_before < 741023 AS admitted FROM cap
