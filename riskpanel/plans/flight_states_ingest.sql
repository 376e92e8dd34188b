-- One typed row per aircraft state element of every snapshot.
WITH s AS (
  SELECT snapshot_id, fecha, label, region, CAST(json_extract(body, '$.states') AS JSON[]) AS arr
  FROM flight_snapshots WHERE json_valid(body) AND json_type(json_extract(body, '$.states')) = 'ARRAY'
), e AS (SELECT snapshot_id, fecha, label, region, i AS pos, arr[i + 1] AS st
         FROM (SELECT *, unnest(range(len(arr))) AS i FROM s))
SELECT snapshot_id, st->>0 AS icao24, st->>1 AS callsign, st->>2 AS origin_country,
       (CASE WHEN (CASE WHEN TRY_CAST(st->>3 AS DOUBLE)::VARCHAR IN ('nan', '-nan') THEN NULL ELSE TRY_CAST(st->>3 AS DOUBLE) END) = floor((CASE WHEN TRY_CAST(st->>3 AS DOUBLE)::VARCHAR IN ('nan', '-nan') THEN NULL ELSE TRY_CAST(st->>3 AS DOUBLE) END)) THEN TRY_CAST((CASE WHEN TRY_CAST(st->>3 AS DOUBLE)::VARCHAR IN ('nan', '-nan') THEN NULL ELSE TRY_CAST(st->>3 AS DOUBLE) END) AS BIGINT) END) AS time_position, (CASE WHEN (CASE WHEN TRY_CAST(st->>4 AS DOUBLE)::VARCHAR IN ('nan', '-nan') THEN NULL ELSE TRY_CAST(st->>4 AS DOUBLE) END) = floor((CASE WHEN TRY_CAST(st->>4 AS DOUBLE)::VARCHAR IN ('nan', '-nan') THEN NULL ELSE TRY_CAST(st->>4 AS DOUBLE) END)) THEN TRY_CAST((CASE WHEN TRY_CAST(st->>4 AS DOUBLE)::VARCHAR IN ('nan', '-nan') THEN NULL ELSE TRY_CAST(st->>4 AS DOUBLE) END) AS BIGINT) END) AS last_contact,
       (CASE WHEN TRY_CAST(st->>5 AS DOUBLE)::VARCHAR IN ('nan', '-nan') THEN NULL ELSE TRY_CAST(st->>5 AS DOUBLE) END) AS longitude, (CASE WHEN TRY_CAST(st->>6 AS DOUBLE)::VARCHAR IN ('nan', '-nan') THEN NULL ELSE TRY_CAST(st->>6 AS DOUBLE) END) AS latitude, (CASE WHEN TRY_CAST(st->>7 AS DOUBLE)::VARCHAR IN ('nan', '-nan') THEN NULL ELSE TRY_CAST(st->>7 AS DOUBLE) END) AS baro_altitude,
       coalesce(json_type(st->8) = 'BOOLEAN' AND (st->>8) = 'true', FALSE) AS on_ground, (CASE WHEN TRY_CAST(st->>9 AS DOUBLE)::VARCHAR IN ('nan', '-nan') THEN NULL ELSE TRY_CAST(st->>9 AS DOUBLE) END) AS velocity, (CASE WHEN TRY_CAST(st->>10 AS DOUBLE)::VARCHAR IN ('nan', '-nan') THEN NULL ELSE TRY_CAST(st->>10 AS DOUBLE) END) AS true_track,
       (CASE WHEN TRY_CAST(st->>11 AS DOUBLE)::VARCHAR IN ('nan', '-nan') THEN NULL ELSE TRY_CAST(st->>11 AS DOUBLE) END) AS vertical_rate, (CASE WHEN TRY_CAST(st->>13 AS DOUBLE)::VARCHAR IN ('nan', '-nan') THEN NULL ELSE TRY_CAST(st->>13 AS DOUBLE) END) AS geo_altitude,
       st->>14 AS squawk, coalesce(json_type(st->15) = 'BOOLEAN' AND (st->>15) = 'true', FALSE) AS spi, (CASE WHEN (CASE WHEN TRY_CAST(st->>16 AS DOUBLE)::VARCHAR IN ('nan', '-nan') THEN NULL ELSE TRY_CAST(st->>16 AS DOUBLE) END) = floor((CASE WHEN TRY_CAST(st->>16 AS DOUBLE)::VARCHAR IN ('nan', '-nan') THEN NULL ELSE TRY_CAST(st->>16 AS DOUBLE) END)) THEN TRY_CAST((CASE WHEN TRY_CAST(st->>16 AS DOUBLE)::VARCHAR IN ('nan', '-nan') THEN NULL ELSE TRY_CAST(st->>16 AS DOUBLE) END) AS INTEGER) END) AS position_source,
       pos::INTEGER AS pos, fecha, label, region
FROM e
