-- Rows, first and last date, distinct dates and mean tone per source.
WITH r AS (
WITH rel AS (
  SELECT * FROM news_events
  WHERE Actor1CountryCode IN ('IRN', 'US', 'YEM', 'IRQ', 'SYR', 'JOR', 'ISR', 'SAU')
     OR Actor2CountryCode IN ('IRN', 'US', 'YEM', 'IRQ', 'SYR', 'JOR', 'ISR', 'SAU')
     OR ActionGeo_CountryCode IN ('IRN', 'US', 'YEM', 'IRQ', 'SYR', 'JOR', 'ISR', 'SAU')
     OR regexp_matches(lower(Actor1Geo_FullName), 'iran|hormuz|persian gulf|yemen|red sea|united states|iraq|syria|jordan|gulf')
     OR regexp_matches(lower(Actor2Geo_FullName), 'iran|hormuz|persian gulf|yemen|red sea|united states|iraq|syria|jordan|gulf')
     OR regexp_matches(lower(ActionGeo_FullName), 'iran|hormuz|persian gulf|yemen|red sea|united states|iraq|syria|jordan|gulf')
     OR regexp_matches(lower(Actor1Name), 'iran|united states|houthi|irgc|pentagon|biden|trump')
     OR regexp_matches(lower(Actor2Name), 'iran|united states|houthi|irgc|pentagon|biden|trump')
), one AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY GlobalEventID ORDER BY DATEADDED) AS rn FROM rel) WHERE rn = 1
)
SELECT GlobalEventID,
       try_strptime(lpad(Day::VARCHAR, 8, '0'), '%Y%m%d')::DATE AS fecha,
       QuadClass,
       CASE WHEN (isnan(GoldsteinScale) OR GoldsteinScale::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE GoldsteinScale END AS GoldsteinScale,
       CASE WHEN (isnan(AvgTone) OR AvgTone::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE AvgTone END AS AvgTone,
       NumMentions, NumArticles, ActionGeo_Lat, ActionGeo_Long,
       CASE WHEN ActionGeo_Lat IS NULL OR ActionGeo_Long IS NULL THEN 'desconocida'
            WHEN ActionGeo_Lat BETWEEN 25.0 AND 27.5 AND ActionGeo_Long BETWEEN 55.5 AND 58.0 THEN 'hormuz'
            WHEN ActionGeo_Lat BETWEEN 11.0 AND 20.0 AND ActionGeo_Long BETWEEN 41.0 AND 45.0 THEN 'mar_rojo'
            WHEN ActionGeo_Lat BETWEEN 23.0 AND 26.0 AND ActionGeo_Long BETWEEN 50.0 AND 56.0 THEN 'golfo_persico'
            ELSE 'region_amplia' END AS region
FROM one

), states AS (
  SELECT fecha FROM (SELECT fecha, unnest(CAST(json_extract(body, '$.states') AS JSON[])) AS st
                     FROM flight_snapshots WHERE json_valid(body) AND json_type(json_extract(body, '$.states')) = 'ARRAY')
), ais AS (SELECT (any_value(received_at) AT TIME ZONE 'UTC')::DATE AS d FROM ship_messages GROUP BY msg_id)
SELECT 'acled' AS source, count(*)::BIGINT AS n_rows, min(event_date) AS first_date, max(event_date) AS last_date,
       count(DISTINCT event_date)::BIGINT AS n_dates, NULL::DOUBLE AS tone_mean
FROM (SELECT DISTINCT ON (event_id_cnty) event_date FROM conflict_events)
UNION ALL SELECT 'gdelt', count(*), min(fecha), max(fecha), count(DISTINCT fecha), avg(AvgTone) FROM r
UNION ALL SELECT 'opensky', count(*), min(fecha), max(fecha), count(DISTINCT fecha), NULL FROM states
UNION ALL SELECT 'maritime', count(*), min(fecha), max(fecha), count(DISTINCT fecha), NULL FROM incidents
UNION ALL SELECT 'firms', count(*), min(acq_date), max(acq_date), count(DISTINCT acq_date), NULL FROM hotspots
UNION ALL SELECT 'ais', count(*), min(d), max(d), count(DISTINCT d), NULL FROM ais
