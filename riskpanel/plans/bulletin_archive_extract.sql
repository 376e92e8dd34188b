-- Archive notice lines matching the incident pattern, with day-first then month-first dates.
WITH pages AS (
  SELECT doc_id, month, string_split_regex(body, '\r?\n') AS arr FROM bulletin_pages WHERE kind = 'archive'
), lines AS (
  SELECT doc_id, month, i AS pos, regexp_replace(arr[i + 1], '^\s+|\s+$', '', 'g') AS line
  FROM (SELECT doc_id, month, arr, unnest(range(len(arr))) AS i FROM pages)
), hits AS (
  SELECT doc_id, pos, month,
         regexp_extract(line, '^(UKMTO\s+INCIDENT\s+[\w/]+)\s+(\d{2}/\d{2}/\d{4})\s+(\d{2}:\d{2})\s+(.+)$', 1) AS referencia,
         regexp_extract(line, '^(UKMTO\s+INCIDENT\s+[\w/]+)\s+(\d{2}/\d{2}/\d{4})\s+(\d{2}:\d{2})\s+(.+)$', 2) AS fecha_raw,
         regexp_extract(line, '^(UKMTO\s+INCIDENT\s+[\w/]+)\s+(\d{2}/\d{2}/\d{4})\s+(\d{2}:\d{2})\s+(.+)$', 3) AS hora,
         regexp_extract(line, '^(UKMTO\s+INCIDENT\s+[\w/]+)\s+(\d{2}/\d{2}/\d{4})\s+(\d{2}:\d{2})\s+(.+)$', 4) AS name4
  FROM lines
  WHERE regexp_matches(line, '^(UKMTO\s+INCIDENT\s+[\w/]+)\s+(\d{2}/\d{2}/\d{4})\s+(\d{2}:\d{2})\s+(.+)$')
)
SELECT doc_id, pos::INTEGER AS pos, referencia,
       coalesce(try_strptime(fecha_raw, '%d/%m/%Y'), try_strptime(fecha_raw, '%m/%d/%Y'))::DATE AS fecha,
       fecha_raw, hora, regexp_replace(name4, '^\s+|\s+$', '', 'g') AS nombre, month AS mes,
       regexp_matches(referencia, '/\d+$') AS es_update
FROM hits
