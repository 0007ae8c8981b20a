-- Data lines 501, 1001, 1501, ... of each fine report file, re-deliveries once.
-- DuckDB dialect, over the views fine_lines, weather_lines and gazetteer_lines.
SELECT DISTINCT file, line_no, line AS value FROM fine_lines
WHERE line_no > 1 AND (line_no - 1) % 500 = 0
