-- Class counts, shares and low-to-high ratio, overall and per split.
WITH p AS (
WITH sp AS (
WITH ce AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id_cnty) AS rn FROM conflict_events) WHERE rn = 1
),
acled_region AS (
  SELECT event_date AS fecha,
         count(event_type) AS acled_region_n_eventos,
         count(*) FILTER (WHERE event_type IN ('Explosions/Remote violence', 'Battles',
                                              'Violence against civilians')) AS acled_region_n_violentos,
         coalesce(sum(fatalities), 0) AS acled_region_fatalities,
         count(*) FILTER (WHERE event_type = 'Explosions/Remote violence') AS acled_region_n_explosions
  FROM ce WHERE event_date IS NOT NULL GROUP BY 1
),
acled_hormuz AS (
  SELECT event_date AS fecha,
         count(event_type) AS acled_hormuz_n_eventos,
         count(*) FILTER (WHERE event_type IN ('Explosions/Remote violence', 'Battles',
                                              'Violence against civilians')) AS acled_hormuz_n_violentos,
         coalesce(sum(fatalities), 0) AS acled_hormuz_fatalities
  FROM ce
  WHERE event_date IS NOT NULL AND latitude BETWEEN 25.0 AND 27.5 AND longitude BETWEEN 55.5 AND 58.0
  GROUP BY 1
),
news_rel AS (
  SELECT * FROM news_events
  WHERE try_strptime(substr(file_name, 1, 8), '%Y%m%d')::DATE BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
    AND (Actor1CountryCode IN ('IRN', 'ISR', 'UAE', 'OMN', 'US', 'SAU')
      OR Actor2CountryCode IN ('IRN', 'ISR', 'UAE', 'OMN', 'US', 'SAU')
      OR ActionGeo_CountryCode IN ('IRN', 'ISR', 'UAE', 'OMN', 'US', 'SAU')
      OR regexp_matches(lower(Actor1Geo_FullName), 'iran|israel|hormuz|persian gulf|gaza|lebanon')
      OR regexp_matches(lower(Actor2Geo_FullName), 'iran|israel|hormuz|persian gulf|gaza|lebanon')
      OR regexp_matches(lower(ActionGeo_FullName), 'iran|israel|hormuz|persian gulf|gaza|lebanon'))
),
news AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY GlobalEventID ORDER BY DATEADDED) AS rn FROM news_rel)
  WHERE rn = 1
),
gdelt AS (
  SELECT try_strptime(lpad(Day::VARCHAR, 8, '0'), '%Y%m%d')::DATE AS fecha,
         count(*) AS gdelt_n_eventos,
         avg(CASE WHEN NOT (isnan(GoldsteinScale) OR GoldsteinScale::VARCHAR IN ('nan', '-nan')) THEN GoldsteinScale END) AS gdelt_goldstein_mean,
         min(CASE WHEN NOT (isnan(GoldsteinScale) OR GoldsteinScale::VARCHAR IN ('nan', '-nan')) THEN GoldsteinScale END) AS gdelt_goldstein_min,
         coalesce(sum(NumMentions), 0) AS gdelt_n_mentions,
         coalesce(sum(NumArticles), 0) AS gdelt_n_articles,
         count(*) FILTER (WHERE QuadClass = 3) AS gdelt_n_conflicto
  FROM news GROUP BY 1 HAVING fecha IS NOT NULL
),
states AS (
  SELECT fecha, unnest(CAST(json_extract(body, '$.states') AS JSON[])) AS st
  FROM flight_snapshots
  WHERE json_valid(body) AND json_type(json_extract(body, '$.states')) = 'ARRAY'
),
opensky AS (
  SELECT fecha,
         count(*) FILTER (WHERE coalesce(json_type(st->0) <> 'NULL', FALSE)) AS opensky_n_vuelos,
         count(*) FILTER (WHERE NOT coalesce(json_type(st->8) = 'BOOLEAN' AND (st->>8) = 'true', FALSE))
           AS opensky_n_airborne,
         count(*) FILTER (WHERE coalesce(json_type(st->8) = 'BOOLEAN' AND (st->>8) = 'true', FALSE))
           AS opensky_n_grounded,
         avg(TRY_CAST(st->>7 AS DOUBLE)) AS opensky_alt_media,
         avg(TRY_CAST(st->>9 AS DOUBLE)) AS opensky_vel_media
  FROM states GROUP BY 1
),
maritime AS (
  SELECT fecha,
         count(*) AS maritime_n_incidentes,
         max(severidad) AS maritime_severidad_max,
         coalesce(sum(severidad), 0) AS maritime_severidad_sum,
         count(*) FILTER (WHERE region = 'hormuz') AS maritime_n_hormuz,
         count(*) FILTER (WHERE tipo IN ('missile_attack', 'drone_attack', 'airstrike', 'seizure'))
           AS maritime_n_ataques_directos
  FROM incidents GROUP BY 1
),
lines AS (
  SELECT doc_id, regexp_replace(unnest(string_split_regex(body, '\r?\n')), '^\s+|\s+$', '', 'g') AS line
  FROM bulletin_pages WHERE kind = 'archive'
),
archive AS (
  SELECT regexp_extract(line, '^(UKMTO\s+INCIDENT\s+[\w/]+)\s+(\d{2}/\d{2}/\d{4})\s+(\d{2}:\d{2})\s+(.+)$', 1) AS referencia,
         coalesce(try_strptime(regexp_extract(line, '^(UKMTO\s+INCIDENT\s+[\w/]+)\s+(\d{2}/\d{2}/\d{4})\s+(\d{2}:\d{2})\s+(.+)$', 2), '%d/%m/%Y'),
                  try_strptime(regexp_extract(line, '^(UKMTO\s+INCIDENT\s+[\w/]+)\s+(\d{2}/\d{2}/\d{4})\s+(\d{2}:\d{2})\s+(.+)$', 2), '%m/%d/%Y'))::DATE AS fecha,
         upper(trim(regexp_extract(line, '^(UKMTO\s+INCIDENT\s+[\w/]+)\s+(\d{2}/\d{2}/\d{4})\s+(\d{2}:\d{2})\s+(.+)$', 4))) AS name_up
  FROM lines
  WHERE regexp_matches(line, '^(UKMTO\s+INCIDENT\s+[\w/]+)\s+(\d{2}/\d{2}/\d{4})\s+(\d{2}:\d{2})\s+(.+)$')
),
ukmto AS (
  SELECT fecha,
         count(*) AS ukmto_n_incidentes,
         count(*) FILTER (WHERE name_up LIKE '%ATTACK%') AS ukmto_n_attacks,
         count(*) FILTER (WHERE name_up NOT LIKE '%ATTACK%' AND name_up NOT LIKE '%HIJACK%'
                          AND name_up LIKE '%SUSPICIOUS%') AS ukmto_n_suspicious,
         count(*) FILTER (WHERE name_up NOT LIKE '%ATTACK%' AND name_up LIKE '%HIJACK%') AS ukmto_n_hijack
  FROM archive WHERE NOT regexp_matches(referencia, '/\d+$') AND fecha IS NOT NULL GROUP BY 1
),
spine AS (
  SELECT CAST(d AS DATE) AS fecha FROM generate_series(DATE '2024-01-01', DATE '2024-12-31', INTERVAL 1 DAY) t(d)
)
SELECT s.fecha,
  coalesce(acled_region_n_eventos, 0)::BIGINT AS acled_region_n_eventos,
  coalesce(acled_region_n_violentos, 0)::BIGINT AS acled_region_n_violentos,
  coalesce(acled_region_fatalities, 0)::BIGINT AS acled_region_fatalities,
  coalesce(acled_region_n_explosions, 0)::BIGINT AS acled_region_n_explosions,
  coalesce(acled_hormuz_n_eventos, 0)::BIGINT AS acled_hormuz_n_eventos,
  coalesce(acled_hormuz_n_violentos, 0)::BIGINT AS acled_hormuz_n_violentos,
  coalesce(acled_hormuz_fatalities, 0)::BIGINT AS acled_hormuz_fatalities,
  coalesce(gdelt_n_eventos, 0)::BIGINT AS gdelt_n_eventos,
  coalesce(gdelt_goldstein_mean, 0)::DOUBLE AS gdelt_goldstein_mean,
  coalesce(gdelt_goldstein_min, 0)::DOUBLE AS gdelt_goldstein_min,
  coalesce(gdelt_n_mentions, 0)::BIGINT AS gdelt_n_mentions,
  coalesce(gdelt_n_articles, 0)::BIGINT AS gdelt_n_articles,
  coalesce(gdelt_n_conflicto, 0)::BIGINT AS gdelt_n_conflicto,
  coalesce(opensky_n_vuelos, 0)::BIGINT AS opensky_n_vuelos,
  coalesce(opensky_n_airborne, 0)::BIGINT AS opensky_n_airborne,
  coalesce(opensky_n_grounded, 0)::BIGINT AS opensky_n_grounded,
  coalesce(opensky_alt_media, 0)::DOUBLE AS opensky_alt_media,
  coalesce(opensky_vel_media, 0)::DOUBLE AS opensky_vel_media,
  coalesce(maritime_n_incidentes, 0)::BIGINT AS maritime_n_incidentes,
  coalesce(maritime_severidad_max, 0)::BIGINT AS maritime_severidad_max,
  coalesce(maritime_severidad_sum, 0)::BIGINT AS maritime_severidad_sum,
  coalesce(maritime_n_hormuz, 0)::BIGINT AS maritime_n_hormuz,
  coalesce(maritime_n_ataques_directos, 0)::BIGINT AS maritime_n_ataques_directos,
  coalesce(ukmto_n_incidentes, 0)::BIGINT AS ukmto_n_incidentes,
  coalesce(ukmto_n_attacks, 0)::BIGINT AS ukmto_n_attacks,
  coalesce(ukmto_n_suspicious, 0)::BIGINT AS ukmto_n_suspicious,
  coalesce(ukmto_n_hijack, 0)::BIGINT AS ukmto_n_hijack
FROM spine s
LEFT JOIN acled_region USING (fecha)
LEFT JOIN acled_hormuz USING (fecha)
LEFT JOIN gdelt USING (fecha)
LEFT JOIN opensky USING (fecha)
LEFT JOIN maritime USING (fecha)
LEFT JOIN ukmto USING (fecha)

), lab AS (
  SELECT *, CASE
    WHEN acled_hormuz_n_violentos > 0 OR acled_hormuz_fatalities > 0 OR maritime_severidad_max >= 4
         OR ukmto_n_attacks >= 2 THEN 'ALTO'
    WHEN ukmto_n_attacks >= 1 OR ukmto_n_incidentes >= 1 OR maritime_severidad_max >= 2
         OR maritime_n_incidentes >= 1 OR acled_region_n_explosions > 35 OR gdelt_n_conflicto > 10 THEN 'MEDIO'
    ELSE 'BAJO' END AS nivel_riesgo
  FROM sp
)
SELECT *, (isodow(fecha) - 1)::INTEGER AS dia_semana, month(fecha)::INTEGER AS mes,
       dayofyear(fecha)::INTEGER AS "dia_del_año",
       coalesce(avg(acled_hormuz_n_violentos) OVER w, 0)::DOUBLE AS acled_hormuz_n_violentos_ma7,
       coalesce(avg(acled_region_n_explosions) OVER w, 0)::DOUBLE AS acled_region_n_explosions_ma7,
       coalesce(avg(gdelt_n_conflicto) OVER w, 0)::DOUBLE AS gdelt_n_conflicto_ma7,
       coalesce(avg(maritime_severidad_sum) OVER w, 0)::DOUBLE AS maritime_severidad_sum_ma7,
       coalesce(avg(maritime_n_incidentes) OVER w, 0)::DOUBLE AS maritime_n_incidentes_ma7,
       coalesce(avg(ukmto_n_attacks) OVER w, 0)::DOUBLE AS ukmto_n_attacks_ma7
FROM lab WINDOW w AS (ORDER BY fecha ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)

), prep AS (
  SELECT fecha,
         CASE WHEN row_number() OVER (ORDER BY fecha) - 1 < floor(0.6 * count(*) OVER ()) THEN 'train'
              WHEN row_number() OVER (ORDER BY fecha) - 1 < floor(0.6 * count(*) OVER ()) + floor(0.2 * count(*) OVER ()) THEN 'val'
              ELSE 'test' END AS split,
         CASE nivel_riesgo WHEN 'BAJO' THEN 0 WHEN 'MEDIO' THEN 1 WHEN 'ALTO' THEN 2 END::INTEGER AS target,
         acled_region_n_eventos::DOUBLE AS acled_region_n_eventos, acled_region_n_violentos::DOUBLE AS acled_region_n_violentos, ln(1 + acled_region_fatalities)::DOUBLE AS acled_region_fatalities, acled_region_n_explosions::DOUBLE AS acled_region_n_explosions, acled_hormuz_n_eventos::DOUBLE AS acled_hormuz_n_eventos, CASE WHEN acled_hormuz_n_violentos > 0 THEN 1.0 ELSE 0.0 END AS acled_hormuz_n_violentos, ln(1 + gdelt_n_eventos)::DOUBLE AS gdelt_n_eventos, gdelt_goldstein_mean::DOUBLE AS gdelt_goldstein_mean, gdelt_goldstein_min::DOUBLE AS gdelt_goldstein_min, ln(1 + gdelt_n_conflicto)::DOUBLE AS gdelt_n_conflicto, maritime_n_incidentes::DOUBLE AS maritime_n_incidentes, maritime_severidad_max::DOUBLE AS maritime_severidad_max, CASE WHEN maritime_n_hormuz > 0 THEN 1.0 ELSE 0.0 END AS maritime_n_hormuz, maritime_n_ataques_directos::DOUBLE AS maritime_n_ataques_directos, ukmto_n_incidentes::DOUBLE AS ukmto_n_incidentes, ln(1 + ukmto_n_attacks)::DOUBLE AS ukmto_n_attacks, dia_semana::DOUBLE AS dia_semana, mes::DOUBLE AS mes, acled_hormuz_n_violentos_ma7::DOUBLE AS acled_hormuz_n_violentos_ma7, acled_region_n_explosions_ma7::DOUBLE AS acled_region_n_explosions_ma7, ln(1 + gdelt_n_conflicto_ma7)::DOUBLE AS gdelt_n_conflicto_ma7, maritime_severidad_sum_ma7::DOUBLE AS maritime_severidad_sum_ma7, maritime_n_incidentes_ma7::DOUBLE AS maritime_n_incidentes_ma7, ukmto_n_attacks_ma7::DOUBLE AS ukmto_n_attacks_ma7
  FROM p
), rows AS (SELECT split, target FROM prep UNION ALL SELECT 'all', target FROM prep),
grid AS (SELECT s.split, t.target FROM (VALUES ('all'), ('train'), ('val'), ('test')) s(split), range(0, 3) t(target)),
counts AS (SELECT split, target, count(*) AS n FROM rows GROUP BY ALL),
full_ AS (SELECT g.split, g.target::INTEGER AS target, coalesce(c.n, 0)::BIGINT AS n
          FROM grid g LEFT JOIN counts c ON c.split = g.split AND c.target = g.target)
SELECT split, target, n, 100.0 * n / sum(n) OVER (PARTITION BY split) AS pct,
       CASE WHEN sum(CASE WHEN target = 2 THEN n END) OVER (PARTITION BY split) > 0
            THEN sum(CASE WHEN target = 0 THEN n END) OVER (PARTITION BY split) * 1.0
                 / sum(CASE WHEN target = 2 THEN n END) OVER (PARTITION BY split) END AS low_high_ratio
FROM full_
