-- Export URLs from three-field file-list lines.
WITH p AS (SELECT line_id, string_split(regexp_replace(line, '^\s+|\s+$', '', 'g'), ' ') AS parts FROM news_manifest)
SELECT line_id, parts[3] AS url, TRY_CAST(parts[1] AS BIGINT) AS size,
       nullif(regexp_extract(parts[3], '(\d{14})\.export', 1), '') AS file_stamp
FROM p WHERE len(parts) = 3 AND contains(parts[3], 'export')
