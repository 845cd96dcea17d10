-- Truck stock workbooks as counts per area, snapshot, weight class, body type and fuel group (DuckDB).
WITH files AS (
  SELECT DISTINCT path, regexp_extract(path, '[^/]*$') AS file_name, split_part(path, '/', 3) AS area
  FROM sheet_rows
  WHERE path LIKE 'Bilstatistik/Lastbil/%' AND starts_with(regexp_extract(path, '[^/]*$'), 'Bestand')
), named AS (
  SELECT path, area,
         TRY_CAST(try_strptime(replace(regexp_extract(file_name, '[0-9]{2}[-.][0-9]{2}[-.][0-9]{4}'), '.', '-'),
                               '%d-%m-%Y') AS DATE) AS snapshot,
         CASE WHEN contains(file_name, 'lette') THEN 'lette' WHEN contains(file_name, 'tunge') THEN 'tunge'
              ELSE 'alle' END AS weight_class
  FROM files
), headers AS (
  SELECT s.path, s.sheet, s.cells AS header FROM sheet_rows s JOIN files f USING (path) WHERE s.row_no = 10
), data AS (
  SELECT s.path, s.sheet, s.cells FROM sheet_rows s JOIN files f USING (path)
  WHERE s.row_no > 10 AND s.cells[2] IS NOT NULL AND s.cells[2] <> 'Total for rapport'
), cells AS (
  SELECT d.path, d.cells[2] AS fuel_cell, h.header[i] AS head, d.cells[i] AS txt
  FROM data d JOIN headers h USING (path, sheet), range(3, len(h.header) + 1) t(i)
  WHERE h.header[i] IS NOT NULL
), tidy AS (
  SELECT n.area, n.snapshot, n.weight_class,
         replace(replace(replace(replace(translate(upper(head), ' ,.-/()', '_______'), 'Å', 'AA'), 'Æ', 'AE'),
                         'Ø', 'OE'), '__', '_') AS body_type,
         coalesce(regexp_extract(fuel_cell, 'PHEV|El'), '') AS m, fuel_cell,
         CASE WHEN regexp_full_match(trim(txt), '-?[0-9]+') THEN CAST(trim(txt) AS BIGINT) ELSE 0 END AS count
  FROM cells c JOIN named n USING (path)
)
SELECT area, snapshot, weight_class, body_type,
       CASE WHEN coalesce(nullif(m, ''), fuel_cell) IN ('Benzin', 'PHEV', 'Brint', 'Ukendt') THEN 'Øvrige drivmidler'
            WHEN coalesce(nullif(m, ''), fuel_cell) IN ('Diesel', 'Gas', 'El') THEN coalesce(nullif(m, ''), fuel_cell)
            END AS fuel_group,
       CAST(sum(count) AS BIGINT) AS count
FROM tidy
GROUP BY ALL
