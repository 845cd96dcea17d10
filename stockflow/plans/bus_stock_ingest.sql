-- Bus stock workbooks as buses per area, snapshot, usage and fuel group (DuckDB).
WITH files AS (
  SELECT DISTINCT path, regexp_extract(path, '[^/]*$') AS file_name, split_part(path, '/', 3) AS area
  FROM sheet_rows
  WHERE path LIKE 'Bilstatistik/Bus/%' AND starts_with(regexp_extract(path, '[^/]*$'), 'Bestand ')
), last_rows AS (
  SELECT path, sheet, max(row_no) AS last_row FROM sheet_rows WHERE path IN (SELECT path FROM files) GROUP BY ALL
), data AS (
  SELECT f.area,
         TRY_CAST(try_strptime(replace(regexp_extract(f.file_name, '[0-9]{2}[-.][0-9]{2}[-.][0-9]{4}'), '.', '-'),
                               '%d-%m-%Y') AS DATE) AS snapshot,
         s.cells[2] AS usage, coalesce(nullif(regexp_extract(s.cells[1], 'PHEV|El'), ''), s.cells[1]) AS fuel,
         CASE WHEN regexp_full_match(trim(s.cells[3]), '-?[0-9]+') THEN CAST(trim(s.cells[3]) AS BIGINT) ELSE 0 END
           AS stock
  FROM sheet_rows s JOIN files f USING (path) JOIN last_rows l USING (path, sheet)
  WHERE s.row_no > 10 AND s.row_no <> l.last_row AND s.cells[2] IS NOT NULL
)
SELECT area, snapshot, usage,
       CASE WHEN fuel IN ('Benzin', 'Gas', 'PHEV', 'Brint', 'Ukendt') THEN 'Øvrige drivmidler'
            WHEN fuel IN ('Diesel', 'El') THEN fuel END AS fuel_group,
       CAST(sum(stock) AS BIGINT) AS stock
FROM data
GROUP BY ALL
