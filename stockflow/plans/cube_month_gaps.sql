-- Months missing strictly inside each cube series of the current table (DuckDB).
WITH areas AS (
  SELECT DISTINCT code FROM cube_labels WHERE dimension = 'area'
), current_cells AS (
  SELECT DISTINCT cube, area, vehicle_type, usage, owner, fuel,
         make_date(CAST(substr(tid, 1, 4) AS INTEGER), CAST(substr(tid, 6, 2) AS INTEGER), 1) AS period
  FROM cube_cells
  WHERE coalesce(regexp_full_match(tid, '[0-9]{4}M(0[1-9]|1[0-2])'), false) AND area IN (SELECT code FROM areas)
), bounds AS (
  SELECT cube, area, vehicle_type, usage, owner, fuel, min(period) AS first_period, max(period) AS last_period
  FROM current_cells GROUP BY ALL
), spine AS (
  SELECT b.*, CAST(m AS DATE) AS missing_period
  FROM bounds b, generate_series(b.first_period, b.last_period, INTERVAL 1 MONTH) t(m)
)
SELECT s.cube, s.area, s.vehicle_type, s.usage, s.owner, s.fuel, s.missing_period, s.first_period, s.last_period
FROM spine s
WHERE NOT EXISTS (
  SELECT 1 FROM current_cells c
  WHERE c.cube IS NOT DISTINCT FROM s.cube AND c.area IS NOT DISTINCT FROM s.area
    AND c.vehicle_type IS NOT DISTINCT FROM s.vehicle_type AND c.usage IS NOT DISTINCT FROM s.usage
    AND c.owner IS NOT DISTINCT FROM s.owner AND c.fuel IS NOT DISTINCT FROM s.fuel AND c.period = s.missing_period)
