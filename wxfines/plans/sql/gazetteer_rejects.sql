-- Distinct gazetteer lines with fewer than 13 fields once trailing empty fields are dropped.
-- DuckDB dialect, over the views fine_lines, weather_lines and gazetteer_lines.
WITH
gsplit AS (
    SELECT line, string_split(rtrim(line, ';'), ';') AS f, rtrim(line, ';') AS body
    FROM gazetteer_lines
),
gvalid AS (
    SELECT f[4] AS street, f[13] AS cp FROM gsplit WHERE body <> '' AND len(f) >= 13
),
gpairs AS (SELECT DISTINCT street, cp FROM gvalid),
streets AS (SELECT street, min(cp) AS cp FROM gpairs GROUP BY street)
SELECT line, CAST(CASE WHEN body = '' THEN 0 ELSE len(f) END AS INTEGER) AS n_fields, count(*) AS copies
FROM gsplit WHERE body = '' OR len(f) < 13 GROUP BY line, n_fields
