-- One record per advisory notice: number, type, optional date, description and location phrase.
WITH pages AS (
  SELECT doc_id, list_filter(list_transform(string_split(body, chr(10)),
                                            lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '') AS arr
  FROM bulletin_pages WHERE kind = 'advisory'
), lines AS (
  SELECT doc_id, i AS pos, arr[i + 1] AS line FROM (SELECT doc_id, arr, unnest(range(len(arr))) AS i FROM pages)
), tagged AS (
  SELECT *, regexp_matches(line, '(?i)^(Advisory|Attack|Suspicious Activity|Hijack|Warning)\s+UKMTO\s+#(\d+)$') AS h FROM lines
), owned AS (
  SELECT *, max(CASE WHEN h THEN pos END) OVER (PARTITION BY doc_id ORDER BY pos
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS owner
  FROM tagged
), blocks AS (
  SELECT doc_id, owner,
         max(CASE WHEN pos = owner THEN line END) AS header,
         max(CASE WHEN pos = owner + 1 THEN line END) AS next_line
  FROM owned WHERE owner IS NOT NULL GROUP BY doc_id, owner
), dated AS (
  SELECT *, coalesce(regexp_matches(next_line, '(?i)^(\d{1,2})\s+(January|February|March|April|May|June|July|August|September|October|November|December)\s+(\d{4})$'), FALSE) AS has_date FROM blocks
), descs AS (
  SELECT d.doc_id, d.owner, coalesce(string_agg(o.line, ' ' ORDER BY o.pos), '') AS descr
  FROM dated d LEFT JOIN owned o ON o.doc_id = d.doc_id AND o.owner = d.owner AND NOT o.h
       AND o.pos >= d.owner + CASE WHEN d.has_date THEN 2 ELSE 1 END
  GROUP BY d.doc_id, d.owner
)
SELECT d.doc_id, d.owner::INTEGER AS pos,
       TRY_CAST(regexp_extract(header, '(?i)^(Advisory|Attack|Suspicious Activity|Hijack|Warning)\s+UKMTO\s+#(\d+)$', 2) AS INTEGER) AS ukmto_id,
       regexp_extract(header, '(?i)^(Advisory|Attack|Suspicious Activity|Hijack|Warning)\s+UKMTO\s+#(\d+)$', 1) AS tipo,
       CASE WHEN has_date THEN try_strptime(
           regexp_extract(next_line, '(?i)^(\d{1,2})\s+(January|February|March|April|May|June|July|August|September|October|November|December)\s+(\d{4})$', 3) || '-' ||
           lpad(list_position(['january', 'february', 'march', 'april', 'may', 'june', 'july', 'august', 'september', 'october', 'november', 'december'], lower(regexp_extract(next_line, '(?i)^(\d{1,2})\s+(January|February|March|April|May|June|July|August|September|October|November|December)\s+(\d{4})$', 2)))::VARCHAR, 2, '0') || '-' ||
           lpad(regexp_extract(next_line, '(?i)^(\d{1,2})\s+(January|February|March|April|May|June|July|August|September|October|November|December)\s+(\d{4})$', 1), 2, '0'), '%Y-%m-%d')::DATE END AS fecha,
       CASE WHEN has_date THEN next_line END AS fecha_raw,
       substr(descr, 1, 500) AS descripcion,
       nullif(regexp_extract(descr, '\d+NM\s+\w+\s+of\s+[^,.]+', 0), '') AS location_hint,
       year(CASE WHEN has_date THEN try_strptime(
           regexp_extract(next_line, '(?i)^(\d{1,2})\s+(January|February|March|April|May|June|July|August|September|October|November|December)\s+(\d{4})$', 3) || '-' ||
           lpad(list_position(['january', 'february', 'march', 'april', 'may', 'june', 'july', 'august', 'september', 'october', 'november', 'december'], lower(regexp_extract(next_line, '(?i)^(\d{1,2})\s+(January|February|March|April|May|June|July|August|September|October|November|December)\s+(\d{4})$', 2)))::VARCHAR, 2, '0') || '-' ||
           lpad(regexp_extract(next_line, '(?i)^(\d{1,2})\s+(January|February|March|April|May|June|July|August|September|October|November|December)\s+(\d{4})$', 1), 2, '0'), '%Y-%m-%d') END)::INTEGER AS year
FROM dated d JOIN descs USING (doc_id, owner)
