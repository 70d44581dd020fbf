-- Whitespace tokens of every line with their 0-based positions.
WITH t AS (SELECT line_id, regexp_extract_all(line, '[^\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+') AS toks FROM text_lines)
SELECT line_id, CAST(i - 1 AS INTEGER) AS pos, toks[i] AS token
FROM t, range(1, len(toks) + 1) AS r(i)
