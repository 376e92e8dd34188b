-- Daily vessel traffic per zone from valid, deduplicated position and static messages.
WITH m AS (
  SELECT DISTINCT ON (msg_id) msg_id, received_at, value FROM ship_messages WHERE json_valid(value)
), p AS (
  SELECT msg_id, (received_at AT TIME ZONE 'UTC')::DATE AS fecha,
         value->>'$.MessageType' AS t,
         TRY_CAST(value->>'$.Metadata.MMSI' AS BIGINT) AS mmsi,
         TRY_CAST(value->>'$.Metadata.Latitude' AS DOUBLE) AS lat,
         TRY_CAST(value->>'$.Metadata.Longitude' AS DOUBLE) AS lon,
         TRY_CAST(value->>'$.Message.PositionReport.Sog' AS DOUBLE) AS sog,
         TRY_CAST(value->>'$.Message.PositionReport.NavigationalStatus' AS INTEGER) AS nav,
         TRY_CAST(value->>'$.Message.ShipStaticData.Type' AS INTEGER) AS ship_type
  FROM m
), v AS (SELECT * FROM p WHERE t IN ('PositionReport', 'ShipStaticData')),
tank AS (SELECT DISTINCT mmsi FROM v WHERE t = 'ShipStaticData' AND ship_type BETWEEN 80 AND 89),
placed AS (
  SELECT v.msg_id, any_value(v.fecha) AS fecha, any_value(v.t) AS t, any_value(v.mmsi) AS mmsi,
         any_value(v.sog) AS sog, any_value(v.nav) AS nav, arg_min(z.name, z.priority) AS zone
  FROM v JOIN zones z ON v.lat BETWEEN z.lat_min AND z.lat_max AND v.lon BETWEEN z.lon_min AND z.lon_max
  GROUP BY v.msg_id
)
SELECT zone, fecha, count(DISTINCT mmsi)::BIGINT AS n_ships,
       count(DISTINCT CASE WHEN mmsi IN (SELECT mmsi FROM tank) THEN mmsi END)::BIGINT AS n_tankers,
       avg(CASE WHEN t = 'PositionReport' THEN sog END) AS mean_sog,
       count(DISTINCT CASE WHEN t = 'PositionReport' AND nav = 1 THEN mmsi END)::BIGINT AS n_anchored,
       count(*)::BIGINT AS n_messages
FROM placed GROUP BY zone, fecha
