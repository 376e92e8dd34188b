-- Key dates and labels times the first three region boxes, 06:00-18:00 UTC epoch bounds.
WITH keys AS (SELECT DISTINCT fecha, label FROM flight_snapshots),
boxes AS (SELECT name AS region, lat_min, lat_max, lon_min, lon_max FROM zones ORDER BY priority, name LIMIT 3)
SELECT fecha, label, region, lat_min, lat_max, lon_min, lon_max,
       (epoch(fecha::TIMESTAMP) + 6 * 3600)::BIGINT AS begin_ts,
       (epoch(fecha::TIMESTAMP) + 18 * 3600)::BIGINT AS end_ts
FROM keys, boxes
