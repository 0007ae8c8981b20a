-- Street and postal code of every gazetteer line, header included.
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
SELECT CASE WHEN body <> '' AND len(f) >= 13 THEN f[4] END AS street,
    CASE WHEN body <> '' AND len(f) >= 13 THEN f[13] END AS cp,
    CASE WHEN body = '' OR len(f) < 13 THEN 'too_few_fields' END AS error
FROM gsplit
