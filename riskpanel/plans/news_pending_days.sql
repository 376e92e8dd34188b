-- Days of 2024 without any landed export file.
WITH loaded AS (
  SELECT DISTINCT try_strptime(regexp_extract(file_name, '^(\d{8})', 1), '%Y%m%d')::DATE AS fecha FROM news_events
)
SELECT d::DATE AS fecha, strftime(d, '%Y%m%d') || '000000.export.CSV.zip' AS file_name
FROM generate_series(DATE '2024-01-01', DATE '2024-12-31', INTERVAL 1 DAY) t(d)
WHERE d::DATE NOT IN (SELECT fecha FROM loaded WHERE fecha IS NOT NULL)
