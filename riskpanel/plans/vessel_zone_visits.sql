-- Stays of each vessel in a zone: successive messages there with gaps of at most 24 hours.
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
), starts AS (
  SELECT *, (lag(msg_id) OVER w IS NULL OR zone IS DISTINCT FROM lag(zone) OVER w
             OR epoch_us(t) - epoch_us(lag(t) OVER w) > 86400000000)::INT AS new
  FROM placed WINDOW w AS (PARTITION BY mmsi ORDER BY t, msg_id)
), numbered AS (
  SELECT *, sum(new) OVER (PARTITION BY mmsi ORDER BY t, msg_id) AS visit FROM starts
), visits AS (
  SELECT mmsi, visit, any_value(zone) AS zone, arg_min(msg_id, (t, msg_id)) AS first_msg_id,
         min(t) AS arrived_at, max(t) AS left_at, count(*) AS n_messages
  FROM numbered WHERE zone IS NOT NULL GROUP BY mmsi, visit
)
SELECT first_msg_id, mmsi, zone, arrived_at, left_at,
       (epoch_us(left_at) - epoch_us(arrived_at)) / 3600000000.0 AS hours, n_messages,
       lead(zone) OVER (PARTITION BY mmsi ORDER BY visit) AS next_zone
FROM visits
