-- Enriched fines: each accepted fine line with the latest weather of its matched postal code
-- and its own date texts. DuckDB dialect, over the views fine_lines, weather_lines and
-- gazetteer_lines. Street names are compared with non-ASCII characters replaced by '?', so
-- that edit distances count characters (address keys hold ASCII letters only).
WITH
fsplit AS (
    SELECT seq, string_split(line, ';') AS f
    FROM fine_lines WHERE line_no >= 1
),
ftext AS (
    SELECT seq, len(f) AS n,
        regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS lugar,
        regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS dia,
        regexp_replace(f[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS mes,
        regexp_replace(f[5], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS anio,
        regexp_replace(f[9], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS puntos,
        regexp_replace(f[7], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_imp,
        regexp_replace(f[12], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_lim,
        regexp_replace(f[13], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_vel
    FROM fsplit
),
ftyped AS (
    SELECT *,
        CASE WHEN t_imp = '' THEN 0.0
             WHEN regexp_full_match(t_imp, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN TRY_CAST(t_imp AS DOUBLE) END AS importe,
        CASE WHEN t_lim = '' THEN 0
             WHEN regexp_full_match(t_lim, '[+-]?[0-9]+') THEN TRY_CAST(t_lim AS INTEGER) END AS limite,
        CASE WHEN t_vel = '' THEN 0
             WHEN regexp_full_match(t_vel, '[+-]?[0-9]+') THEN TRY_CAST(t_vel AS INTEGER) END AS velocidad
    FROM ftext
),
accepted AS (
    SELECT seq, lugar, dia, mes, anio, puntos, importe,
        regexp_replace(
            array_to_string(
                list_filter(
                    string_split(
                        CASE WHEN strpos(lugar, ' - ') > 0
                             THEN substr(lugar, 1, strpos(lugar, ' - ') - 1) ELSE lugar END,
                        ' '),
                    lambda x: x NOT IN ('S/N', 'AV', '-', 'CR', 'GT', 'KM', 'CL', 'P.', '_', 'CALLE')),
                ''),
            '[^A-Za-z]', '', 'g') AS address_key,
        CASE WHEN regexp_full_match(anio, '[0-9]+') AND regexp_full_match(mes, '[0-9]+')
                  AND regexp_full_match(dia, '[0-9]+')
                  AND TRY_CAST(anio AS BIGINT) <= 1000000 AND TRY_CAST(mes AS BIGINT) <= 10000000
                  AND TRY_CAST(dia AS BIGINT) <= 100000000
             THEN make_date(
                    CAST((CAST(anio AS BIGINT) * 12 + CAST(mes AS BIGINT) - 1) // 12 AS BIGINT),
                    CAST((CAST(anio AS BIGINT) * 12 + CAST(mes AS BIGINT) - 1) % 12 + 1 AS BIGINT),
                    1) + CAST(CAST(dia AS BIGINT) - 1 AS INTEGER)
        END AS raw_date
    FROM ftyped
    WHERE n >= 13 AND importe IS NOT NULL AND isfinite(importe)
      AND limite IS NOT NULL AND velocidad IS NOT NULL
),
dated AS (
    SELECT *,
        CASE WHEN year(raw_date) BETWEEN 1 AND 9999 THEN raw_date END AS event_date
    FROM accepted
),
gsplit AS (
    SELECT string_split(rtrim(line, ';'), ';') AS f, rtrim(line, ';') AS body
    FROM gazetteer_lines
),
streets AS (
    SELECT f[4] AS street, min(f[13]) AS cp
    FROM gsplit WHERE body <> '' AND len(f) >= 13
    GROUP BY f[4]
),
keys AS (SELECT DISTINCT address_key FROM dated),
scored AS (
    SELECT k.address_key, s.street, s.cp,
        levenshtein(k.address_key, regexp_replace(s.street, '[^\x00-\x7F]', '?', 'g')) AS distance
    FROM keys k CROSS JOIN streets s
),
nearest AS (
    SELECT address_key, street, cp, distance FROM (
        SELECT *, row_number() OVER (PARTITION BY address_key ORDER BY distance, street, cp) AS rn
        FROM scored) WHERE rn = 1
),
matched AS (
    SELECT d.*, CASE WHEN nr.distance < 2 * length(d.lugar) THEN nr.cp END AS cp
    FROM dated d LEFT JOIN nearest nr USING (address_key)
),
wsplit AS (
    SELECT seq, string_split(rtrim(line, ';'), ';') AS f
    FROM weather_lines WHERE line_no >= 1 AND rtrim(line, ';') <> ''
),
wfull AS (
    SELECT seq, f, string_split(rtrim(f[2], '-'), '-') AS codes, rtrim(f[2], '-') AS codes_text
    FROM wsplit WHERE len(f) >= 12
),
wrecords AS (
    SELECT seq, code_pos, code, f FROM (
        SELECT seq, f, unnest(codes) AS code, unnest(generate_series(0, len(codes) - 1)) AS code_pos
        FROM wfull WHERE codes_text <> '')
    WHERE code <> ''
),
wvalues AS (
    SELECT seq, code_pos,
        code || '-' || f[5] || '-' || f[4] || '-' || f[3] AS key,
        code || ';' || array_to_string(
            [f[3], f[4], f[5], f[6], split_part(f[7], ' ', 1), split_part(f[8], ' ', 1), f[9],
             split_part(f[10], ' ', 1), split_part(f[11], ' ', 1)] || f[12:], ';') AS value
    FROM wrecords
),
wparts AS (
    SELECT seq, code_pos, key,
        rtrim(regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), ';') AS body
    FROM wvalues
),
wfields AS (
    SELECT seq, code_pos, key,
        CASE WHEN body = '' THEN [] ELSE string_split(body, ';') END AS v
    FROM wparts
),
wtext AS (
    SELECT seq, code_pos, key, len(v) AS n,
        regexp_replace(v[6], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_max,
        regexp_replace(v[7], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_min,
        regexp_replace(v[10], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_wind,
        regexp_replace(v[11], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_rain
    FROM wfields
),
wtyped AS (
    SELECT seq, code_pos, key, n,
        CASE WHEN t_max = '' THEN 0.0
             WHEN regexp_full_match(t_max, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN TRY_CAST(t_max AS DOUBLE) END AS maxTemp,
        CASE WHEN t_min = '' THEN 0.0
             WHEN regexp_full_match(t_min, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN TRY_CAST(t_min AS DOUBLE) END AS minTemp,
        CASE WHEN t_wind = '' THEN 0.0
             WHEN regexp_full_match(t_wind, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN TRY_CAST(t_wind AS DOUBLE) END AS viento,
        CASE WHEN t_rain = '' THEN 0.0
             WHEN regexp_full_match(t_rain, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN TRY_CAST(t_rain AS DOUBLE) END AS lluvia
    FROM wtext
),
latest AS (
    SELECT key, maxTemp, minTemp, viento, lluvia FROM (
        SELECT *, row_number() OVER (PARTITION BY key ORDER BY seq DESC, code_pos DESC) AS rn
        FROM wtyped
        WHERE n >= 11 AND maxTemp IS NOT NULL AND minTemp IS NOT NULL
          AND viento IS NOT NULL AND lluvia IS NOT NULL
          AND isfinite(maxTemp) AND isfinite(minTemp) AND isfinite(viento) AND isfinite(lluvia))
    WHERE rn = 1
),
joined AS (
    SELECT m.*, w.key AS wkey, w.maxTemp, w.minTemp, w.viento, w.lluvia,
        CASE WHEN m.cp IS NULL THEN 'no_street'
             WHEN w.key IS NULL THEN 'no_weather' ELSE 'matched' END AS match_status
    FROM matched m
    LEFT JOIN latest w ON w.key = m.cp || '-' || m.dia || '-' || m.mes || '-' || m.anio
)
SELECT seq, cp,
    CAST(CAST(event_date - DATE '1970-01-01' AS BIGINT) * 86400000 AS VARCHAR) AS fecha,
    mes, importe, puntos,
    CASE WHEN match_status = 'matched' THEN maxTemp END AS maxTemp,
    CASE WHEN match_status = 'matched' THEN minTemp END AS minTemp,
    CASE WHEN match_status = 'matched' THEN viento END AS viento,
    CASE WHEN match_status = 'matched' THEN lluvia END AS lluvia,
    match_status,
    CASE WHEN match_status = 'matched' AND event_date IS NULL THEN 'bad_date' END AS error
FROM joined
