-- The compacted weather state: exactly one row per key, the latest accepted record.
-- DuckDB dialect, over the views fine_lines, weather_lines and gazetteer_lines.
WITH
wsplit AS (
    SELECT seq, received, file, line_no, line,
        CASE WHEN rtrim(line, ';') = '' THEN [] ELSE string_split(rtrim(line, ';'), ';') END AS f
    FROM weather_lines WHERE line_no >= 1
),
wfull AS (
    SELECT *, string_split(rtrim(f[2], '-'), '-') AS codes, rtrim(f[2], '-') AS codes_text
    FROM wsplit WHERE len(f) >= 12
),
wrecords AS (
    SELECT * FROM (
        SELECT seq, received, file, line_no, line, f, unnest(codes) AS code,
            unnest(generate_series(0, len(codes) - 1)) AS code_pos
        FROM wfull WHERE codes_text <> '')
    WHERE code <> ''
),
wvalues AS (
    SELECT seq, received, file, line_no, line, f, CAST(code_pos AS INTEGER) AS code_pos,
        code || '-' || f[5] || '-' || f[4] || '-' || f[3] AS key,
        code || ';' || array_to_string(
            [f[3], f[4], f[5], f[6], split_part(f[7], ' ', 1), split_part(f[8], ' ', 1), f[9],
             split_part(f[10], ' ', 1), split_part(f[11], ' ', 1)] || f[12:], ';') AS value
    FROM wrecords
),
wparts AS (
    SELECT *, rtrim(regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), ';') AS body FROM wvalues
),
wfields AS (
    SELECT *, CASE WHEN body = '' THEN [] ELSE string_split(body, ';') END AS v FROM wparts
),
wtyped AS (
    SELECT *, len(v) AS nv, v[1] AS cp, v[2] AS anio, v[3] AS mes, v[4] AS dia,
        CASE WHEN regexp_replace(v[6], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = '' THEN 0.0 WHEN regexp_full_match(regexp_replace(v[6], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(v[6], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END AS maxTemp0,
        CASE WHEN regexp_replace(v[7], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = '' THEN 0.0 WHEN regexp_full_match(regexp_replace(v[7], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(v[7], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END AS minTemp0,
        CASE WHEN regexp_replace(v[10], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = '' THEN 0.0 WHEN regexp_full_match(regexp_replace(v[10], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(v[10], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END AS viento0,
        CASE WHEN regexp_replace(v[11], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = '' THEN 0.0 WHEN regexp_full_match(regexp_replace(v[11], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(v[11], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END AS lluvia0
    FROM wfields
),
wparsed AS (
    SELECT *,
        CASE WHEN isfinite(maxTemp0) THEN maxTemp0 END AS maxTemp,
        CASE WHEN isfinite(minTemp0) THEN minTemp0 END AS minTemp,
        CASE WHEN isfinite(viento0) THEN viento0 END AS viento,
        CASE WHEN isfinite(lluvia0) THEN lluvia0 END AS lluvia
    FROM wtyped
),
wchecked AS (
    SELECT *, CASE WHEN nv < 11 THEN 'too_few_fields'
                   WHEN maxTemp IS NULL OR minTemp IS NULL OR viento IS NULL OR lluvia IS NULL
                   THEN 'bad_number' END AS error
    FROM wparsed
),
waccepted AS (SELECT * FROM wchecked WHERE error IS NULL),
latest AS (
    SELECT key, cp, anio, mes, dia, maxTemp, minTemp, viento, lluvia, seq, code_pos FROM (
        SELECT *, row_number() OVER (PARTITION BY key ORDER BY seq DESC, code_pos DESC) AS rn
        FROM waccepted) WHERE rn = 1
)
SELECT key, cp, anio, mes, dia, maxTemp, minTemp, viento, lluvia, seq, code_pos FROM latest
