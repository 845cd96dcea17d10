-- Car stock per fuel group at each year's last month in the data, shares rounded half to even (DuckDB).
WITH areas AS (
  SELECT DISTINCT code FROM cube_labels WHERE dimension = 'area'
), valid AS (
  SELECT * FROM cube_cells
  WHERE coalesce(regexp_full_match(tid, '[0-9]{4}M(0[1-9]|1[0-2])'), false) AND area IN (SELECT code FROM areas)
    AND area = '000' AND cube = 'BST10' AND vehicle_type = '4110' AND usage = '1000'
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY cube, area, vehicle_type, usage, owner, fuel, tid
                               ORDER BY loaded_at DESC, extract_id DESC) AS rn
  FROM valid
), grouped AS (
  SELECT make_date(CAST(substr(tid, 1, 4) AS INTEGER), CAST(substr(tid, 6, 2) AS INTEGER), 1) AS period,
         CASE WHEN l.label LIKE '%hybrid%' THEN 'Plug-in-hybrid'
              WHEN l.label IN ('Drivmidler i alt', 'Benzin', 'Diesel', 'El') THEN l.label
              ELSE 'Øvrige drivmidler' END AS fuel_group,
         sum(coalesce(value, 0)) AS stock
  FROM ranked r
  LEFT JOIN (SELECT DISTINCT code, label FROM cube_labels WHERE dimension = 'fuel') l ON r.fuel = l.code
  WHERE rn = 1
  GROUP BY ALL
), rows AS (
  SELECT *, max(period) OVER (PARTITION BY year(period)) AS snapshot FROM grouped WHERE fuel_group <> 'Drivmidler i alt'
), kept AS (
  SELECT *, sum(stock) OVER (PARTITION BY snapshot) AS whole FROM rows WHERE period = snapshot
)
SELECT CAST(year(snapshot) AS INTEGER) AS year, snapshot,
       CASE WHEN month(snapshot) = 12 THEN CAST(year(snapshot) AS VARCHAR)
            ELSE ['januar', 'februar', 'marts', 'april', 'maj', 'juni', 'juli', 'august', 'september', 'oktober',
                  'november', 'december'][month(snapshot)] || ' ' || CAST(year(snapshot) AS VARCHAR) END AS label,
       fuel_group, CAST(stock AS BIGINT) AS stock,
       CASE WHEN whole = 0 THEN NULL ELSE
         (CASE WHEN 2 * ((1000 * stock) % whole) > whole
                 OR (2 * ((1000 * stock) % whole) = whole AND ((1000 * stock) // whole) % 2 = 1)
               THEN (1000 * stock) // whole + 1 ELSE (1000 * stock) // whole END) / 10.0
       END AS share
FROM kept
