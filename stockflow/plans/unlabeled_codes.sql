-- Codes of landed cube rows without a label in the code lists, with row counts (DuckDB).
WITH stacked AS (
  SELECT 'area' AS dimension, area AS code FROM cube_cells
  UNION ALL SELECT 'vehicle_type', vehicle_type FROM cube_cells
  UNION ALL SELECT 'usage', usage FROM cube_cells
  UNION ALL SELECT 'owner', owner FROM cube_cells
  UNION ALL SELECT 'fuel', fuel FROM cube_cells
)
SELECT s.dimension, s.code, count(*) AS rows
FROM stacked s
WHERE s.code IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM cube_labels l WHERE l.dimension = s.dimension AND l.code = s.code)
GROUP BY s.dimension, s.code
