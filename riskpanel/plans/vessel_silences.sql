-- Successive messages of a vessel more than 24 hours apart, with the zones before and after.
WITH parsed AS (
  SELECT DISTINCT msg_id, received_at, TRY_CAST(value AS JSON) AS j FROM ship_messages
), sent AS (
  SELECT msg_id, (j->>'$.Metadata.MMSI')::BIGINT AS mmsi,
         (j->>'$.Metadata.Latitude')::DOUBLE AS lat, (j->>'$.Metadata.Longitude')::DOUBLE AS lon,
         coalesce(TRY_CAST(replace(j->>'$.Metadata.time_utc', ' +0000 UTC', '+00') AS TIMESTAMPTZ),
                  received_at) AS t
  FROM parsed WHERE j->>'$.Metadata.MMSI' IS NOT NULL
), placed AS (
  SELECT s.*, (SELECT arg_min(name, priority) FROM zones z
               WHERE s.lat BETWEEN z.lat_min AND z.lat_max AND s.lon BETWEEN z.lon_min AND z.lon_max
              ) AS zone
  FROM sent s
), pairs AS (
  SELECT mmsi, t AS last_seen, lead(t) OVER w AS next_seen, zone AS last_zone,
         lead(zone) OVER w AS next_zone
  FROM placed WINDOW w AS (PARTITION BY mmsi ORDER BY t, msg_id)
)
SELECT mmsi, last_seen, next_seen,
       (epoch_us(next_seen) - epoch_us(last_seen)) / 3600000000.0 AS gap_hours, last_zone, next_zone
FROM pairs WHERE epoch_us(next_seen) - epoch_us(last_seen) > 86400000000
