-- Backfill: file day in 2024, relevant by the backfill rule, first landed per event id.
WITH rel AS (
  SELECT * FROM news_events
  WHERE try_strptime(substr(file_name, 1, 8), '%Y%m%d')::DATE BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' AND (Actor1CountryCode IN ('IRN', 'ISR', 'UAE', 'OMN', 'US', 'SAU') OR Actor2CountryCode IN ('IRN', 'ISR', 'UAE', 'OMN', 'US', 'SAU') OR ActionGeo_CountryCode IN ('IRN', 'ISR', 'UAE', 'OMN', 'US', 'SAU')
     OR regexp_matches(lower(Actor1Geo_FullName), 'iran|israel|hormuz|persian gulf|gaza|lebanon')
     OR regexp_matches(lower(Actor2Geo_FullName), 'iran|israel|hormuz|persian gulf|gaza|lebanon')
     OR regexp_matches(lower(ActionGeo_FullName), 'iran|israel|hormuz|persian gulf|gaza|lebanon'))
)
SELECT GlobalEventID, Day, MonthYear, Year, FractionDate, Actor1Code, Actor1Name, Actor1CountryCode, Actor2Code, Actor2Name, Actor2CountryCode, IsRootEvent, EventCode, EventBaseCode, EventRootCode, QuadClass, GoldsteinScale, NumMentions, NumSources, NumArticles, AvgTone, Actor1Geo_Type, Actor1Geo_FullName, Actor1Geo_CountryCode, Actor1Geo_Lat, Actor1Geo_Long, Actor2Geo_Type, Actor2Geo_FullName, Actor2Geo_CountryCode, Actor2Geo_Lat, Actor2Geo_Long, ActionGeo_Type, ActionGeo_FullName, ActionGeo_CountryCode, ActionGeo_Lat, ActionGeo_Long, DATEADDED, SOURCEURL, file_name FROM (
  SELECT *, row_number() OVER (PARTITION BY GlobalEventID ORDER BY DATEADDED) AS rn FROM rel) WHERE rn = 1
