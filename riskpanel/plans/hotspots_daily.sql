-- Detections per zone (lowest priority box holding the point) and day.
WITH placed AS (
  SELECT h.acq_date, h.frp, arg_min(z.name, z.priority) AS zone
  FROM (SELECT row_number() OVER () AS rid, * FROM hotspots) h
  JOIN zones z ON h.latitude BETWEEN z.lat_min AND z.lat_max AND h.longitude BETWEEN z.lon_min AND z.lon_max
  GROUP BY h.rid, h.acq_date, h.frp
)
SELECT zone, acq_date, count(*)::BIGINT AS n_hotspots, coalesce(sum(frp), 0.0)::DOUBLE AS frp_sum,
       max(frp)::DOUBLE AS frp_max
FROM placed GROUP BY zone, acq_date
