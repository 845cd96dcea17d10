-- Used-car import workbooks as counts per area, month and fuel, copied files counted once (DuckDB).
WITH imports AS (
  SELECT * FROM sheet_rows WHERE path LIKE 'Bilstatistik/Brugtimport/%'
), header AS (
  SELECT path, sheet, min(row_no) AS header_row FROM imports WHERE cells[2] IS NOT NULL GROUP BY ALL
), data AS (
  SELECT i.path, regexp_extract(i.path, '[^/]*$') AS file_name, split_part(i.path, '/', 3) AS area,
         i.cells[2] AS fuel_raw,
         CASE WHEN regexp_full_match(replace(trim(i.cells[3]), '.', ''), '-?[0-9]+')
              THEN CAST(replace(trim(i.cells[3]), '.', '') AS BIGINT) END AS count,
         TRY_CAST(replace(regexp_replace(i.cells[4], '[%\s]', '', 'g'), ',', '.') AS DOUBLE) AS share_pct
  FROM imports i JOIN header h USING (path, sheet)
  WHERE i.row_no > h.header_row AND i.cells[2] IS NOT NULL
), dated AS (
  SELECT *,
         TRY_CAST(try_strptime(regexp_extract_all(file_name, '[0-9]{2}[-.][0-9]{2}[-.][0-9]{4}')[1], '%d-%m-%Y') AS DATE)
           AS date_start,
         TRY_CAST(try_strptime(regexp_extract_all(file_name, '[0-9]{2}[-.][0-9]{2}[-.][0-9]{4}')[2], '%d-%m-%Y') AS DATE)
           AS date_end,
         row_number() OVER (PARTITION BY area,
                              regexp_extract_all(file_name, '[0-9]{2}[-.][0-9]{2}[-.][0-9]{4}')[1],
                              regexp_extract_all(file_name, '[0-9]{2}[-.][0-9]{2}[-.][0-9]{4}')[2], fuel_raw
                            ORDER BY length(file_name), path) AS pick
  FROM data
), grouped AS (
  SELECT *, coalesce(nullif(regexp_extract(fuel_raw, 'PHEV|El'), ''), fuel_raw) AS m FROM dated WHERE pick = 1
)
SELECT area, date_start, date_end, fuel_raw,
       CASE WHEN m = 'Benzin (MHEV)' THEN 'Benzin' WHEN m = 'Diesel (MHEV)' THEN 'Diesel'
            WHEN m = 'PHEV' THEN 'Plug-in-hybrid' WHEN m = 'Total for rapport' THEN 'Total'
            WHEN m IN ('Brint', 'Ukendt', 'Gas', 'Hybrid (HEV), diesel/el', 'Hybrid (HEV), benzin/el')
              THEN 'Øvrige drivmidler'
            ELSE m END AS fuel_group,
       count, share_pct
FROM grouped
