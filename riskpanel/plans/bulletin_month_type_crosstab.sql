-- Original 2024 archive notices per month and type, all twelve months.
WITH pages AS (
  SELECT string_split_regex(body, '\r?\n') AS arr FROM bulletin_pages WHERE kind = 'archive'
), lines AS (
  SELECT regexp_replace(arr[i + 1], '^\s+|\s+$', '', 'g') AS line
  FROM (SELECT arr, unnest(range(len(arr))) AS i FROM pages)
), rows AS (
  SELECT regexp_extract(line, '^(UKMTO\s+INCIDENT\s+[\w/]+)\s+(\d{2}/\d{2}/\d{4})\s+(\d{2}:\d{2})\s+(.+)$', 1) AS ref,
         coalesce(try_strptime(regexp_extract(line, '^(UKMTO\s+INCIDENT\s+[\w/]+)\s+(\d{2}/\d{2}/\d{4})\s+(\d{2}:\d{2})\s+(.+)$', 2), '%d/%m/%Y'),
                  try_strptime(regexp_extract(line, '^(UKMTO\s+INCIDENT\s+[\w/]+)\s+(\d{2}/\d{2}/\d{4})\s+(\d{2}:\d{2})\s+(.+)$', 2), '%m/%d/%Y'))::DATE AS fecha,
         upper(regexp_extract(line, '^(UKMTO\s+INCIDENT\s+[\w/]+)\s+(\d{2}/\d{2}/\d{4})\s+(\d{2}:\d{2})\s+(.+)$', 4)) AS u
  FROM lines
  WHERE regexp_matches(line, '^(UKMTO\s+INCIDENT\s+[\w/]+)\s+(\d{2}/\d{2}/\d{4})\s+(\d{2}:\d{2})\s+(.+)$')
), typed AS (
  SELECT month(fecha) AS mes, CASE WHEN u LIKE '%ATTACK%' THEN 'Attack' WHEN u LIKE '%HIJACK%' THEN 'Hijack'
                     WHEN u LIKE '%SUSPICIOUS%' THEN 'Suspicious' ELSE 'Warning' END AS t
  FROM rows WHERE NOT regexp_matches(ref, '/\d+$') AND fecha IS NOT NULL AND year(fecha) = 2024
)
SELECT m.mes::INTEGER AS mes,
       count(t) FILTER (WHERE t = 'Attack')::BIGINT AS attack,
       count(t) FILTER (WHERE t = 'Hijack')::BIGINT AS hijack,
       count(t) FILTER (WHERE t = 'Suspicious')::BIGINT AS suspicious,
       count(t) FILTER (WHERE t = 'Warning')::BIGINT AS warning,
       count(t)::BIGINT AS total
FROM range(1, 13) m(mes) LEFT JOIN typed USING (mes) GROUP BY m.mes
