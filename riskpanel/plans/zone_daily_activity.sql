-- Per zone and day of 2024: conflict, news, incident and hotspot activity with a risk flag.
WITH ce AS (SELECT DISTINCT ON (event_id_cnty) * FROM conflict_events),
r AS (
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

),
c AS (SELECT zone, event_date AS fecha, count(*) AS n_conflict,
        count(*) FILTER (WHERE event_type IN ('Battles', 'Explosions/Remote violence', 'Violence against civilians')) AS n_violent,
        coalesce(sum(fatalities), 0) AS fatalities
      FROM (SELECT x.event_date, x.event_type, x.fatalities, arg_min(z.name, z.priority) AS zone
  FROM (SELECT row_number() OVER () AS rid, * FROM ce) x
  JOIN zones z ON x.latitude BETWEEN z.lat_min AND z.lat_max AND x.longitude BETWEEN z.lon_min AND z.lon_max
  GROUP BY x.rid, x.event_date, x.event_type, x.fatalities) GROUP BY ALL),
n AS (SELECT zone, fecha, count(*) AS n_news, count(*) FILTER (WHERE QuadClass = 3) AS n_news_conflict
      FROM (SELECT x.fecha, x.QuadClass, arg_min(z.name, z.priority) AS zone
  FROM (SELECT row_number() OVER () AS rid, * FROM r) x
  JOIN zones z ON x.ActionGeo_Lat BETWEEN z.lat_min AND z.lat_max AND x.ActionGeo_Long BETWEEN z.lon_min AND z.lon_max
  GROUP BY x.rid, x.fecha, x.QuadClass) WHERE fecha IS NOT NULL GROUP BY ALL),
i AS (SELECT zone, fecha, count(*) AS n_incidents, max(severidad) AS severity_max
      FROM (SELECT x.fecha, x.severidad, arg_min(z.name, z.priority) AS zone
  FROM (SELECT row_number() OVER () AS rid, * FROM incidents) x
  JOIN zones z ON x.lat BETWEEN z.lat_min AND z.lat_max AND x.lon BETWEEN z.lon_min AND z.lon_max
  GROUP BY x.rid, x.fecha, x.severidad) GROUP BY ALL),
h AS (SELECT zone, acq_date AS fecha, count(*) AS n_hotspots
      FROM (SELECT x.acq_date, arg_min(z.name, z.priority) AS zone
  FROM (SELECT row_number() OVER () AS rid, * FROM hotspots) x
  JOIN zones z ON x.latitude BETWEEN z.lat_min AND z.lat_max AND x.longitude BETWEEN z.lon_min AND z.lon_max
  GROUP BY x.rid, x.acq_date) GROUP BY ALL),
spine AS (SELECT name AS zone, d::DATE AS fecha FROM zones,
          generate_series(DATE '2024-01-01', DATE '2024-12-31', INTERVAL 1 DAY) t(d))
SELECT zone, fecha,
  coalesce(n_conflict, 0)::BIGINT AS n_conflict, coalesce(n_violent, 0)::BIGINT AS n_violent,
  coalesce(fatalities, 0)::BIGINT AS fatalities, coalesce(n_news, 0)::BIGINT AS n_news,
  coalesce(n_news_conflict, 0)::BIGINT AS n_news_conflict, coalesce(n_incidents, 0)::BIGINT AS n_incidents,
  coalesce(severity_max, 0)::INTEGER AS severity_max, coalesce(n_hotspots, 0)::BIGINT AS n_hotspots,
  CASE WHEN coalesce(n_violent, 0) > 0 OR coalesce(severity_max, 0) >= 4 THEN 'ALTO'
       WHEN coalesce(n_incidents, 0) >= 1 OR coalesce(n_news_conflict, 0) > 10 THEN 'MEDIO'
       ELSE 'BAJO' END AS risk_flag
FROM spine LEFT JOIN c USING (zone, fecha) LEFT JOIN n USING (zone, fecha)
LEFT JOIN i USING (zone, fecha) LEFT JOIN h USING (zone, fecha)
