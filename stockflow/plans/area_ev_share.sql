-- Electric share of the car stock in every area at the newest month, halves rounded to even (DuckDB).
WITH areas AS (
  SELECT DISTINCT code FROM cube_labels WHERE dimension = 'area'
), valid AS (
  SELECT * FROM cube_cells
  WHERE coalesce(regexp_full_match(tid, '[0-9]{4}M(0[1-9]|1[0-2])'), false) AND area IN (SELECT code FROM areas)
    AND cube = 'BST10' AND vehicle_type = '4110' AND usage = '1000'
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY cube, area, vehicle_type, usage, owner, fuel, tid
                               ORDER BY loaded_at DESC, extract_id DESC) AS rn
  FROM valid
), grouped AS (
  SELECT area, make_date(CAST(substr(tid, 1, 4) AS INTEGER), CAST(substr(tid, 6, 2) AS INTEGER), 1) AS period,
         CASE WHEN l.label LIKE '%hybrid%' THEN 'Plug-in-hybrid'
              WHEN l.label IN ('Drivmidler i alt', 'Benzin', 'Diesel', 'El') THEN l.label
              ELSE 'Øvrige drivmidler' END AS fuel_group,
         coalesce(value, 0) AS value
  FROM ranked r
  LEFT JOIN (SELECT DISTINCT code, label FROM cube_labels WHERE dimension = 'fuel') l ON r.fuel = l.code
  WHERE rn = 1
), n AS (
  SELECT max(period) AS n FROM grouped
), at_n AS (
  SELECT area, n.n AS period,
         sum(CASE WHEN fuel_group = 'El' THEN value ELSE 0 END) AS electric,
         sum(CASE WHEN fuel_group <> 'Drivmidler i alt' THEN value ELSE 0 END) AS total
  FROM grouped, n WHERE period = n.n GROUP BY area, n.n
)
SELECT a.area, l.label AS area_name, a.period, CAST(a.electric AS BIGINT) AS electric, CAST(a.total AS BIGINT) AS total,
       CASE WHEN a.total = 0 THEN NULL ELSE
         (CASE WHEN 2 * ((1000 * a.electric) % a.total) > a.total
                 OR (2 * ((1000 * a.electric) % a.total) = a.total AND ((1000 * a.electric) // a.total) % 2 = 1)
               THEN (1000 * a.electric) // a.total + 1 ELSE (1000 * a.electric) // a.total END) / 10.0
       END AS share
FROM at_n a
LEFT JOIN (SELECT DISTINCT code, label FROM cube_labels WHERE dimension = 'area') l ON a.area = l.code
