-- Detections inside the strait box over the last five days of 2024, every row kept.
SELECT latitude, longitude, brightness, frp, acq_date, acq_time, confidence, daynight, source
FROM hotspots
WHERE latitude BETWEEN 25.0 AND 27.5 AND longitude BETWEEN 55.5 AND 58.0
  AND acq_date BETWEEN DATE '2024-12-27' AND DATE '2024-12-31'
