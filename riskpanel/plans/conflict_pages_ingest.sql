-- Typed, deduplicated 2024 events decoded from landed feed pages.
WITH recs AS (
  SELECT unnest(CAST(json_extract(body, '$.data') AS JSON[])) AS r
  FROM conflict_pages WHERE json_valid(body) AND json_type(json_extract(body, '$.data')) = 'ARRAY'
), typed AS (
  SELECT r->>'event_id_cnty' AS event_id_cnty, try_strptime(r->>'event_date', '%Y-%m-%d')::DATE AS event_date,
         r->>'event_type' AS event_type, r->>'sub_event_type' AS sub_event_type, r->>'actor1' AS actor1,
         r->>'actor2' AS actor2, r->>'country' AS country,
         (CASE WHEN TRY_CAST(r->>'latitude' AS DOUBLE)::VARCHAR IN ('nan', '-nan') THEN NULL ELSE TRY_CAST(r->>'latitude' AS DOUBLE) END) AS latitude, (CASE WHEN TRY_CAST(r->>'longitude' AS DOUBLE)::VARCHAR IN ('nan', '-nan') THEN NULL ELSE TRY_CAST(r->>'longitude' AS DOUBLE) END) AS longitude,
         (CASE WHEN (CASE WHEN TRY_CAST(r->>'fatalities' AS DOUBLE)::VARCHAR IN ('nan', '-nan') THEN NULL ELSE TRY_CAST(r->>'fatalities' AS DOUBLE) END) = floor((CASE WHEN TRY_CAST(r->>'fatalities' AS DOUBLE)::VARCHAR IN ('nan', '-nan') THEN NULL ELSE TRY_CAST(r->>'fatalities' AS DOUBLE) END)) THEN TRY_CAST((CASE WHEN TRY_CAST(r->>'fatalities' AS DOUBLE)::VARCHAR IN ('nan', '-nan') THEN NULL ELSE TRY_CAST(r->>'fatalities' AS DOUBLE) END) AS INTEGER) END) AS fatalities, r->>'notes' AS notes
  FROM recs
)
SELECT DISTINCT ON (event_id_cnty) * FROM typed WHERE event_date IS NOT NULL AND year(event_date) = 2024
