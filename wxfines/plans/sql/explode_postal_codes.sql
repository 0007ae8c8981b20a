-- One row per non-empty postal code of each weather data line.
-- DuckDB dialect, over the views fine_lines, weather_lines and gazetteer_lines.
SELECT seq, code_pos, cp FROM (
    SELECT seq, unnest(codes) AS cp, CAST(unnest(generate_series(0, len(codes) - 1)) AS INTEGER) AS code_pos
    FROM (SELECT seq, string_split(rtrim(string_split(line, ';')[2], '-'), '-') AS codes,
                 rtrim(string_split(line, ';')[2], '-') AS codes_text
          FROM weather_lines WHERE line_no >= 1 AND len(string_split(line, ';')) >= 2)
    WHERE codes_text <> '')
WHERE cp <> ''
