-- Conflict, news, incident and hotspot rows in one schema with a source tag.
SELECT event_id_cnty AS event_key, event_date::TIMESTAMP AS ts, 'acled' AS source, country,
       latitude AS lat, longitude AS lon, notes AS text, event_type, fatalities::DOUBLE AS value
FROM conflict_events
UNION ALL
SELECT GlobalEventID::VARCHAR, try_strptime(lpad(Day::VARCHAR, 8, '0'), '%Y%m%d'), 'gdelt',
       ActionGeo_CountryCode, ActionGeo_Lat, ActionGeo_Long, SOURCEURL, EventCode, GoldsteinScale::DOUBLE
FROM news_events
UNION ALL
SELECT NULL, fecha::TIMESTAMP, 'maritime', NULL, lat, lon, descripcion, tipo, severidad::DOUBLE FROM incidents
UNION ALL
SELECT NULL, acq_date::TIMESTAMP, 'firms', NULL, latitude, longitude, NULL, 'hotspot', frp::DOUBLE FROM hotspots
