-- Lines per capture file with the first and last line id.
SELECT file_name, count(*) AS n_lines, min(line_id) AS first_line_id, max(line_id) AS last_line_id
FROM tick_lines
GROUP BY file_name
