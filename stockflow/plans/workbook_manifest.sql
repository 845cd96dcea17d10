-- Every landed workbook with kind, area, weight class, file-name dates and sheet and row counts (DuckDB).
WITH per_path AS (
  SELECT path, CAST(count(DISTINCT sheet) AS INTEGER) AS sheets, count(*) AS rows FROM sheet_rows GROUP BY path
), named AS (
  SELECT *, regexp_extract(path, '[^/]*$') AS file_name,
         regexp_extract_all(regexp_extract(path, '[^/]*$'), '[0-9]{2}[-.][0-9]{2}[-.][0-9]{4}') AS found
  FROM per_path
)
SELECT path, file_name,
       CASE WHEN starts_with(path, 'Bilstatistik/Lastbil/') AND starts_with(file_name, 'Bestand') THEN 'truck_stock'
            WHEN starts_with(path, 'Bilstatistik/Lastbil/') AND starts_with(file_name, 'Nyregistreringer') THEN 'truck_new'
            WHEN starts_with(path, 'Bilstatistik/Bus/') AND starts_with(file_name, 'Bestand') THEN 'bus_stock'
            WHEN starts_with(path, 'Bilstatistik/Bus/') AND starts_with(file_name, 'Nyregistreringer') THEN 'bus_new'
            WHEN starts_with(path, 'Bilstatistik/Brugtimport/') THEN 'used_import'
            WHEN starts_with(path, 'Ladeinfrastruktur/') THEN 'chargers'
            WHEN starts_with(path, 'Togkontoret/') THEN 'rail' END AS kind,
       CASE WHEN starts_with(path, 'Bilstatistik/') THEN split_part(path, '/', 3) END AS area,
       CASE WHEN contains(file_name, 'lette') THEN 'lette' WHEN contains(file_name, 'tunge') THEN 'tunge' END
         AS weight_class,
       TRY_CAST(try_strptime(replace(found[1], '.', '-'), '%d-%m-%Y') AS DATE) AS date_from,
       TRY_CAST(try_strptime(replace(coalesce(found[2], found[1]), '.', '-'), '%d-%m-%Y') AS DATE) AS date_to,
       sheets, rows
FROM named
