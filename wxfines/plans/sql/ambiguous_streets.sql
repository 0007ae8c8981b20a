-- Gazetteer streets carrying two or more postal codes.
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
SELECT street, list_sort(list_distinct(list(cp))) AS codes,
    CAST(count(DISTINCT cp) AS INTEGER) AS n_codes, count(*) AS n_lines
FROM gvalid GROUP BY street HAVING count(DISTINCT cp) >= 2
