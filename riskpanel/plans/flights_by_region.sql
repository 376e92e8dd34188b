-- Aircraft states per date and region, plus a per-date total with region null.
WITH s AS (
  SELECT fecha, region FROM (
    SELECT fecha, region, unnest(CAST(json_extract(body, '$.states') AS JSON[])) AS st
    FROM flight_snapshots WHERE json_valid(body) AND json_type(json_extract(body, '$.states')) = 'ARRAY')
)
SELECT fecha, region, count(*)::BIGINT AS n_states FROM s GROUP BY fecha, region
UNION ALL
SELECT fecha, NULL AS region, count(*)::BIGINT AS n_states FROM s GROUP BY fecha
