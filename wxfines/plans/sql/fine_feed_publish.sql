-- Every 500th data line of each fine file, trimmed, numbered in (file, line_no) order.
-- DuckDB dialect, over the views fine_lines, weather_lines and gazetteer_lines.
SELECT file, line_no, row_number() OVER (ORDER BY file, line_no) - 1 AS offset, '' AS key,
    regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS value
FROM (SELECT DISTINCT file, line_no, line FROM fine_lines WHERE line_no > 1 AND (line_no - 1) % 500 = 0)
