-- Exact speed quartiles of all position reports per zone and month.
WITH m AS (
  SELECT DISTINCT msg_id, received_at, value FROM ship_messages WHERE json_valid(value)
), reports AS (
  SELECT date_trunc('month', received_at AT TIME ZONE 'UTC')::DATE AS month,
         (value->>'$.Metadata.Latitude')::DOUBLE AS lat,
         (value->>'$.Metadata.Longitude')::DOUBLE AS lon,
         (value->>'$.Message.PositionReport.Sog')::DOUBLE AS sog
  FROM m WHERE value->>'$.MessageType' = 'PositionReport'
), placed AS (
  SELECT r.*, (SELECT arg_min(name, priority) FROM zones z
               WHERE r.lat BETWEEN z.lat_min AND z.lat_max AND r.lon BETWEEN z.lon_min AND z.lon_max
              ) AS zone
  FROM reports r WHERE sog IS NOT NULL
)
SELECT zone, month, count(*) AS n_reports, quantile_cont(sog, 0.25) AS p25,
       quantile_cont(sog, 0.5) AS p50, quantile_cont(sog, 0.75) AS p75
FROM placed WHERE zone IS NOT NULL GROUP BY zone, month
