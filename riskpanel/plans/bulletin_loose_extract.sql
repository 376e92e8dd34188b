-- Loose notices: per header block the last date, last coordinates and first long line; one row per title.
WITH pages AS (
  SELECT doc_id, url, list_filter(list_transform(string_split(body, chr(10)),
                                                 lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '') AS arr
  FROM bulletin_pages WHERE kind = 'loose'
), lines AS (
  SELECT doc_id, url, i AS pos, arr[i + 1] AS line FROM (SELECT doc_id, url, arr, unnest(range(len(arr))) AS i FROM pages)
), c1 AS (
  SELECT *, (contains(line, 'Advisory') OR contains(line, 'Warning') OR contains(line, 'Incident'))
             AND regexp_matches(line, 'UKMTO #\d+|\d{4}-\d+') AS h FROM lines
), c2 AS (SELECT *, NOT h AND regexp_matches(line, '^\d{1,2}\s+(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)\s+\d{4}') AS d FROM c1),
c3 AS (SELECT *, NOT h AND NOT d AND regexp_matches(line, '\d+°\d+''\s*[NS].*\d+°\d+''\s*[EW]') AS c FROM c2),
c4 AS (SELECT *, NOT h AND NOT d AND NOT c AND length(line) > 30 AS x,
              max(CASE WHEN h THEN pos END) OVER (PARTITION BY doc_id ORDER BY pos
                                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS owner
       FROM c3),
blocks AS (
  SELECT doc_id, owner, any_value(url) AS source_label,
         max(CASE WHEN pos = owner THEN line END) AS titulo,
         arg_max(line, pos) FILTER (WHERE d) AS fecha,
         arg_max(line, pos) FILTER (WHERE c) AS coordenadas,
         arg_min(line, pos) FILTER (WHERE x) AS descripcion
  FROM c4 WHERE owner IS NOT NULL GROUP BY doc_id, owner
), firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY titulo ORDER BY doc_id, owner) AS rn FROM blocks) WHERE rn = 1
)
SELECT titulo,
       CASE WHEN contains(titulo, 'Advisory') THEN 'Advisory' WHEN contains(titulo, 'Warning') THEN 'Warning'
            ELSE 'Incident' END AS tipo,
       fecha, coordenadas, descripcion, source_label
FROM firsts
