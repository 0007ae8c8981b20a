-- Data lines of the fine report files, one per distinct (file, line_no, line).
-- DuckDB dialect, over the views fine_lines, weather_lines and gazetteer_lines.
SELECT DISTINCT file, line_no, line AS value FROM fine_lines WHERE line_no >= 1
