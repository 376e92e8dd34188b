-- Dominant root code and spread of tone per day of refined news.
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
       NumMentions, NumArticles, ActionGeo_Lat, ActionGeo_Long, EventRootCode,
       CASE WHEN ActionGeo_Lat IS NULL OR ActionGeo_Long IS NULL THEN 'desconocida'
            WHEN ActionGeo_Lat BETWEEN 25.0 AND 27.5 AND ActionGeo_Long BETWEEN 55.5 AND 58.0 THEN 'hormuz'
            WHEN ActionGeo_Lat BETWEEN 11.0 AND 20.0 AND ActionGeo_Long BETWEEN 41.0 AND 45.0 THEN 'mar_rojo'
            WHEN ActionGeo_Lat BETWEEN 23.0 AND 26.0 AND ActionGeo_Long BETWEEN 50.0 AND 56.0 THEN 'golfo_persico'
            ELSE 'region_amplia' END AS region
FROM one

), base AS (
  SELECT fecha, EventRootCode, AvgTone, GoldsteinScale FROM r WHERE fecha IS NOT NULL
), codes AS (
  SELECT fecha, EventRootCode, count(*) AS c FROM base WHERE EventRootCode IS NOT NULL GROUP BY ALL
), dom AS (
  SELECT fecha, arg_min(EventRootCode, (-c, EventRootCode)) AS dominant_root, max(c)::BIGINT AS dominant_count
  FROM codes GROUP BY fecha
)
SELECT b.fecha, dom.dominant_root, dom.dominant_count,
       stddev_samp(AvgTone) AS tone_sd, stddev_samp(GoldsteinScale) AS goldstein_sd
FROM base b LEFT JOIN dom USING (fecha) GROUP BY b.fecha, dom.dominant_root, dom.dominant_count
