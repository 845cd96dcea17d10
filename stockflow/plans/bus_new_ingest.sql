-- Each area's newest bus registration workbook as counts per complete quarter, usage and fuel (DuckDB).
WITH files AS (
  SELECT DISTINCT path, split_part(path, '/', 3) AS area,
         regexp_extract_all(regexp_extract(path, '[^/]*$'), '[0-9]{2}[-.][0-9]{2}[-.][0-9]{4}') AS found
  FROM sheet_rows
  WHERE starts_with(path, 'Bilstatistik/Bus/') AND starts_with(regexp_extract(path, '[^/]*$'), 'Nyregistreringer')
), dated AS (
  SELECT path, area,
         TRY_CAST(try_strptime(replace(coalesce(found[2], found[1]), '.', '-'), '%d-%m-%Y') AS DATE) AS date_to
  FROM files
), newest AS (
  SELECT * FROM (SELECT *, max(date_to) OVER (PARTITION BY area) AS best FROM dated WHERE date_to IS NOT NULL)
  WHERE date_to = best
), headers AS (
  SELECT s.path, s.sheet, s.cells AS header FROM sheet_rows s JOIN newest USING (path) WHERE s.row_no = 11
), data AS (
  SELECT s.path, s.sheet, s.cells, n.area, n.date_to
  FROM sheet_rows s JOIN newest n USING (path)
  WHERE s.row_no > 11 AND s.cells[4] IS NOT NULL AND coalesce(s.cells[3], '') <> 'Total'
), cells AS (
  SELECT d.area, d.date_to, d.cells[4] AS usage,
         coalesce(nullif(regexp_extract(d.cells[3], 'PHEV|El'), ''), d.cells[3]) AS fuel_raw,
         regexp_extract(h.header[i], '^KVT\s+([1-4])\s+([0-9]{4})$', 1) AS q,
         regexp_extract(h.header[i], '^KVT\s+([1-4])\s+([0-9]{4})$', 2) AS y,
         d.cells[i] AS txt
  FROM data d JOIN headers h USING (path, sheet), range(1, len(h.header) + 1) t(i)
), quarters AS (
  SELECT area, usage, fuel_raw, make_date(CAST(y AS INTEGER), CAST(q AS INTEGER) * 3 - 2, 1) AS quarter,
         date_trunc('quarter', date_to + INTERVAL 1 DAY) - INTERVAL 3 MONTH AS complete_to,
         CASE WHEN regexp_full_match(trim(txt), '-?[0-9]+') THEN CAST(trim(txt) AS BIGINT) ELSE 0 END AS count
  FROM cells WHERE q <> ''
)
SELECT area, quarter, usage, fuel_raw, CAST(sum(count) AS BIGINT) AS count
FROM quarters
WHERE quarter <= complete_to
GROUP BY ALL
