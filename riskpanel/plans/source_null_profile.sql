-- Null count per column of the landed conflict and news tables.
SELECT 'conflict_events' AS table_name, 'event_id_cnty' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "event_id_cnty" IS NULL)::BIGINT AS n_null FROM conflict_events
UNION ALL
SELECT 'conflict_events' AS table_name, 'event_date' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "event_date" IS NULL)::BIGINT AS n_null FROM conflict_events
UNION ALL
SELECT 'conflict_events' AS table_name, 'event_type' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "event_type" IS NULL)::BIGINT AS n_null FROM conflict_events
UNION ALL
SELECT 'conflict_events' AS table_name, 'sub_event_type' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "sub_event_type" IS NULL)::BIGINT AS n_null FROM conflict_events
UNION ALL
SELECT 'conflict_events' AS table_name, 'actor1' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "actor1" IS NULL)::BIGINT AS n_null FROM conflict_events
UNION ALL
SELECT 'conflict_events' AS table_name, 'actor2' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "actor2" IS NULL)::BIGINT AS n_null FROM conflict_events
UNION ALL
SELECT 'conflict_events' AS table_name, 'country' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "country" IS NULL)::BIGINT AS n_null FROM conflict_events
UNION ALL
SELECT 'conflict_events' AS table_name, 'latitude' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "latitude" IS NULL)::BIGINT AS n_null FROM conflict_events
UNION ALL
SELECT 'conflict_events' AS table_name, 'longitude' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "longitude" IS NULL)::BIGINT AS n_null FROM conflict_events
UNION ALL
SELECT 'conflict_events' AS table_name, 'fatalities' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "fatalities" IS NULL)::BIGINT AS n_null FROM conflict_events
UNION ALL
SELECT 'conflict_events' AS table_name, 'notes' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "notes" IS NULL)::BIGINT AS n_null FROM conflict_events
UNION ALL
SELECT 'news_events' AS table_name, 'GlobalEventID' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "GlobalEventID" IS NULL)::BIGINT AS n_null FROM news_events
UNION ALL
SELECT 'news_events' AS table_name, 'Day' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "Day" IS NULL)::BIGINT AS n_null FROM news_events
UNION ALL
SELECT 'news_events' AS table_name, 'MonthYear' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "MonthYear" IS NULL)::BIGINT AS n_null FROM news_events
UNION ALL
SELECT 'news_events' AS table_name, 'Year' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "Year" IS NULL)::BIGINT AS n_null FROM news_events
UNION ALL
SELECT 'news_events' AS table_name, 'FractionDate' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "FractionDate" IS NULL)::BIGINT AS n_null FROM news_events
UNION ALL
SELECT 'news_events' AS table_name, 'Actor1Code' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "Actor1Code" IS NULL)::BIGINT AS n_null FROM news_events
UNION ALL
SELECT 'news_events' AS table_name, 'Actor1Name' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "Actor1Name" IS NULL)::BIGINT AS n_null FROM news_events
UNION ALL
SELECT 'news_events' AS table_name, 'Actor1CountryCode' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "Actor1CountryCode" IS NULL)::BIGINT AS n_null FROM news_events
UNION ALL
SELECT 'news_events' AS table_name, 'Actor2Code' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "Actor2Code" IS NULL)::BIGINT AS n_null FROM news_events
UNION ALL
SELECT 'news_events' AS table_name, 'Actor2Name' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "Actor2Name" IS NULL)::BIGINT AS n_null FROM news_events
UNION ALL
SELECT 'news_events' AS table_name, 'Actor2CountryCode' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "Actor2CountryCode" IS NULL)::BIGINT AS n_null FROM news_events
UNION ALL
SELECT 'news_events' AS table_name, 'IsRootEvent' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "IsRootEvent" IS NULL)::BIGINT AS n_null FROM news_events
UNION ALL
SELECT 'news_events' AS table_name, 'EventCode' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "EventCode" IS NULL)::BIGINT AS n_null FROM news_events
UNION ALL
SELECT 'news_events' AS table_name, 'EventBaseCode' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "EventBaseCode" IS NULL)::BIGINT AS n_null FROM news_events
UNION ALL
SELECT 'news_events' AS table_name, 'EventRootCode' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "EventRootCode" IS NULL)::BIGINT AS n_null FROM news_events
UNION ALL
SELECT 'news_events' AS table_name, 'QuadClass' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "QuadClass" IS NULL)::BIGINT AS n_null FROM news_events
UNION ALL
SELECT 'news_events' AS table_name, 'GoldsteinScale' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "GoldsteinScale" IS NULL)::BIGINT AS n_null FROM news_events
UNION ALL
SELECT 'news_events' AS table_name, 'NumMentions' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "NumMentions" IS NULL)::BIGINT AS n_null FROM news_events
UNION ALL
SELECT 'news_events' AS table_name, 'NumSources' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "NumSources" IS NULL)::BIGINT AS n_null FROM news_events
UNION ALL
SELECT 'news_events' AS table_name, 'NumArticles' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "NumArticles" IS NULL)::BIGINT AS n_null FROM news_events
UNION ALL
SELECT 'news_events' AS table_name, 'AvgTone' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "AvgTone" IS NULL)::BIGINT AS n_null FROM news_events
UNION ALL
SELECT 'news_events' AS table_name, 'Actor1Geo_Type' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "Actor1Geo_Type" IS NULL)::BIGINT AS n_null FROM news_events
UNION ALL
SELECT 'news_events' AS table_name, 'Actor1Geo_FullName' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "Actor1Geo_FullName" IS NULL)::BIGINT AS n_null FROM news_events
UNION ALL
SELECT 'news_events' AS table_name, 'Actor1Geo_CountryCode' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "Actor1Geo_CountryCode" IS NULL)::BIGINT AS n_null FROM news_events
UNION ALL
SELECT 'news_events' AS table_name, 'Actor1Geo_Lat' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "Actor1Geo_Lat" IS NULL)::BIGINT AS n_null FROM news_events
UNION ALL
SELECT 'news_events' AS table_name, 'Actor1Geo_Long' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "Actor1Geo_Long" IS NULL)::BIGINT AS n_null FROM news_events
UNION ALL
SELECT 'news_events' AS table_name, 'Actor2Geo_Type' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "Actor2Geo_Type" IS NULL)::BIGINT AS n_null FROM news_events
UNION ALL
SELECT 'news_events' AS table_name, 'Actor2Geo_FullName' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "Actor2Geo_FullName" IS NULL)::BIGINT AS n_null FROM news_events
UNION ALL
SELECT 'news_events' AS table_name, 'Actor2Geo_CountryCode' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "Actor2Geo_CountryCode" IS NULL)::BIGINT AS n_null FROM news_events
UNION ALL
SELECT 'news_events' AS table_name, 'Actor2Geo_Lat' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "Actor2Geo_Lat" IS NULL)::BIGINT AS n_null FROM news_events
UNION ALL
SELECT 'news_events' AS table_name, 'Actor2Geo_Long' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "Actor2Geo_Long" IS NULL)::BIGINT AS n_null FROM news_events
UNION ALL
SELECT 'news_events' AS table_name, 'ActionGeo_Type' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "ActionGeo_Type" IS NULL)::BIGINT AS n_null FROM news_events
UNION ALL
SELECT 'news_events' AS table_name, 'ActionGeo_FullName' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "ActionGeo_FullName" IS NULL)::BIGINT AS n_null FROM news_events
UNION ALL
SELECT 'news_events' AS table_name, 'ActionGeo_CountryCode' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "ActionGeo_CountryCode" IS NULL)::BIGINT AS n_null FROM news_events
UNION ALL
SELECT 'news_events' AS table_name, 'ActionGeo_Lat' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "ActionGeo_Lat" IS NULL)::BIGINT AS n_null FROM news_events
UNION ALL
SELECT 'news_events' AS table_name, 'ActionGeo_Long' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "ActionGeo_Long" IS NULL)::BIGINT AS n_null FROM news_events
UNION ALL
SELECT 'news_events' AS table_name, 'DATEADDED' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "DATEADDED" IS NULL)::BIGINT AS n_null FROM news_events
UNION ALL
SELECT 'news_events' AS table_name, 'SOURCEURL' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "SOURCEURL" IS NULL)::BIGINT AS n_null FROM news_events
UNION ALL
SELECT 'news_events' AS table_name, 'file_name' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "file_name" IS NULL)::BIGINT AS n_null FROM news_events
