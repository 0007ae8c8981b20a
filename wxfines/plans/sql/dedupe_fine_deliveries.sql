-- First arrival of each distinct fine data line, with its number of copies.
-- DuckDB dialect, over the views fine_lines, weather_lines and gazetteer_lines.
SELECT min(seq) AS seq, arg_min(received, seq) AS received, file, line_no, line, count(*) AS copies
FROM fine_lines WHERE line_no >= 1 GROUP BY file, line_no, line
