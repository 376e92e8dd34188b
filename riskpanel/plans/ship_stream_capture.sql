-- Position and static messages inside the strait box, flattened, one per msg_id.
WITH m AS (
  SELECT DISTINCT ON (msg_id) msg_id, received_at, value FROM ship_messages WHERE json_valid(value)
), p AS (
  SELECT msg_id, received_at, value->>'$.MessageType' AS t,
         TRY_CAST(value->>'$.Metadata.MMSI' AS BIGINT) AS mmsi,
         TRY_CAST(value->>'$.Metadata.Latitude' AS DOUBLE) AS latitude,
         TRY_CAST(value->>'$.Metadata.Longitude' AS DOUBLE) AS longitude,
         value->>'$.Metadata.ShipName' AS meta_name,
         TRY_CAST(value->>'$.Message.PositionReport.Sog' AS DOUBLE) AS sog,
         TRY_CAST(value->>'$.Message.PositionReport.Cog' AS DOUBLE) AS cog,
         TRY_CAST(value->>'$.Message.PositionReport.NavigationalStatus' AS INTEGER) AS nav,
         value->>'$.Message.ShipStaticData.Name' AS static_name,
         TRY_CAST(value->>'$.Message.ShipStaticData.Type' AS INTEGER) AS ship_type,
         value->>'$.Message.ShipStaticData.Destination' AS destination
  FROM m
)
SELECT msg_id, received_at AS "timestamp", mmsi,
       coalesce(regexp_replace(CASE WHEN t = 'PositionReport' THEN meta_name ELSE static_name END,
                               '^\s+|\s+$', '', 'g'), '') AS ship_name,
       latitude, longitude,
       CASE WHEN t = 'PositionReport' THEN sog END AS sog,
       CASE WHEN t = 'PositionReport' THEN cog END AS cog,
       CASE WHEN t = 'PositionReport' THEN nav END AS nav_status,
       CASE WHEN t = 'ShipStaticData' THEN ship_type END AS ship_type,
       CASE WHEN t = 'ShipStaticData' THEN regexp_replace(destination, '^\s+|\s+$', '', 'g') END AS destination,
       t AS msg_type
FROM p
WHERE t IN ('PositionReport', 'ShipStaticData')
  AND latitude BETWEEN 25.0 AND 27.5 AND longitude BETWEEN 55.5 AND 58.0
