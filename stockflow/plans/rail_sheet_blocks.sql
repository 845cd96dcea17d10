-- Stacked tables of the rail workbook sheets as long rows, positions 2 to 14 of every data row (DuckDB).
WITH rail AS (
  SELECT * FROM sheet_rows WHERE starts_with(path, 'Togkontoret/')
), cut AS (
  SELECT path, sheet, min(row_no) AS cut_row FROM rail WHERE cells[1] = 'Beregningsprincipper generelt:' GROUP BY ALL
), kept AS (
  SELECT r.* FROM rail r LEFT JOIN cut c USING (path, sheet)
  WHERE (c.cut_row IS NULL OR r.row_no < c.cut_row)
    AND len(list_filter(r.cells, lambda x: x IS NOT NULL)) > 0
    AND coalesce(r.cells[1] <> 'Bemærkninger', true)
), marked AS (
  SELECT *,
         CASE WHEN regexp_full_match(coalesce(cells[1], ''), 'Tabel [0-9]+') THEN row_no END AS start_row,
         CASE WHEN regexp_full_match(coalesce(cells[1], ''), 'Tabel [0-9]+')
              THEN CAST(regexp_extract(cells[1], '[0-9]+') AS INTEGER) END AS tab
  FROM kept
), filled AS (
  SELECT *, last_value(start_row IGNORE NULLS) OVER w AS blk, last_value(tab IGNORE NULLS) OVER w AS table_no
  FROM marked
  WINDOW w AS (PARTITION BY path, sheet ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY path, sheet, blk ORDER BY row_no) AS i FROM filled WHERE blk IS NOT NULL
), titled AS (
  SELECT *,
         first(CASE WHEN i = 2 THEN cells[1] END IGNORE NULLS) OVER (PARTITION BY path, sheet, blk) AS title,
         first(CASE WHEN i = 3 THEN cells END IGNORE NULLS) OVER (PARTITION BY path, sheet, blk) AS header
  FROM numbered
)
SELECT path, sheet, table_no, title, cells[1] AS row_label, header[j] AS col, cells[j] AS value
FROM titled, range(2, 15) t(j)
WHERE i >= 4
