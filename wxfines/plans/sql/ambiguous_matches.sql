-- Address keys whose nearest streets at equal distance carry two or more codes.
-- DuckDB dialect, over the views fine_lines, weather_lines and gazetteer_lines.
WITH
fsplit AS (
    SELECT seq, received, file, line_no, line, string_split(line, ';') AS f
    FROM fine_lines WHERE line_no >= 1
),
ftext AS (
    SELECT seq, received, file, line_no, line, len(f) AS n,
        regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS calificacion,
        regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS lugar,
        regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS dia,
        regexp_replace(f[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS mes,
        regexp_replace(f[5], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS anio,
        regexp_replace(f[6], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS hora,
        regexp_replace(f[8], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS descuento,
        regexp_replace(f[9], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS puntos,
        regexp_replace(f[10], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS denunciante,
        regexp_replace(f[11], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS hecho,
        regexp_replace(f[7], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_imp,
        regexp_replace(f[12], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_lim,
        regexp_replace(f[13], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_vel
    FROM fsplit
),
ftyped AS (
    SELECT *,
        CASE WHEN t_imp = '' THEN 0.0 WHEN regexp_full_match(t_imp, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(t_imp AS DOUBLE) END AS importe0,
        CASE WHEN t_lim = '' THEN 0 WHEN regexp_full_match(t_lim, '[+-]?[0-9]+') THEN TRY_CAST(t_lim AS INTEGER) END AS limite,
        CASE WHEN t_vel = '' THEN 0 WHEN regexp_full_match(t_vel, '[+-]?[0-9]+') THEN TRY_CAST(t_vel AS INTEGER) END AS velocidad
    FROM ftext
),
fparsed AS (
    SELECT *, CASE WHEN isfinite(importe0) THEN importe0 END AS importe,
        CASE WHEN n < 13 THEN 'too_few_fields'
             WHEN importe0 IS NULL OR NOT isfinite(importe0) OR limite IS NULL OR velocidad IS NULL
             THEN 'bad_number' END AS error
    FROM ftyped
),
accepted AS (
    SELECT *,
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
    FROM fparsed WHERE error IS NULL
),
dated AS (
    SELECT *, CASE WHEN year(raw_date) BETWEEN 1 AND 9999 THEN raw_date END AS event_date
    FROM accepted
),
gsplit AS (
    SELECT line, string_split(rtrim(line, ';'), ';') AS f, rtrim(line, ';') AS body
    FROM gazetteer_lines
),
gvalid AS (
    SELECT f[4] AS street, f[13] AS cp FROM gsplit WHERE body <> '' AND len(f) >= 13
),
gpairs AS (SELECT DISTINCT street, cp FROM gvalid),
streets AS (SELECT street, min(cp) AS cp FROM gpairs GROUP BY street),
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
    SELECT d.*, nr.distance,
        CASE WHEN nr.distance < 2 * length(d.lugar) THEN nr.street END AS street,
        CASE WHEN nr.distance < 2 * length(d.lugar) THEN nr.cp END AS cp
    FROM dated d LEFT JOIN nearest nr USING (address_key)
),
keyed AS (
    SELECT *, cp || '-' || dia || '-' || mes || '-' || anio AS key FROM matched
)
SELECT n.address_key, CAST(n.distance AS INTEGER) AS distance,
    list_sort(list_distinct(list(p.cp))) AS codes, any_value(n.cp) AS chosen_cp, any_value(c.fines) AS fines
FROM nearest n
JOIN gpairs p ON levenshtein(n.address_key, regexp_replace(p.street, '[^\x00-\x7F]', '?', 'g')) = n.distance
JOIN (SELECT address_key, count(*) AS fines FROM accepted GROUP BY address_key) c USING (address_key)
GROUP BY n.address_key, n.distance HAVING count(DISTINCT p.cp) >= 2
