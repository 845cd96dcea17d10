-- Tidy punctuality series: newest workbook per operator and year plus later report months (DuckDB).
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
, blocks AS (
  SELECT path, sheet, table_no, title, cells[1] AS row_label, header[j] AS col, cells[j] AS value
  FROM titled, range(2, 15) t(j)
  WHERE i >= 4
), files AS (
  SELECT DISTINCT path,
         regexp_extract(path, '^Togkontoret/([^/]+)/[^/]+/[^/]*_([a-zæøå]+)_([0-9]{4})\.xlsx$', 1) AS operator,
         CAST(regexp_extract(path, '^Togkontoret/([^/]+)/[^/]+/[^/]*_([a-zæøå]+)_([0-9]{4})\.xlsx$', 3) AS INTEGER) AS aar,
         list_position(['januar', 'februar', 'marts', 'april', 'maj', 'juni', 'juli', 'august', 'september',
                        'oktober', 'november', 'december'],
                       regexp_extract(path, '^Togkontoret/([^/]+)/[^/]+/[^/]*_([a-zæøå]+)_([0-9]{4})\.xlsx$', 2))
           AS file_month
  FROM sheet_rows WHERE starts_with(path, 'Togkontoret/')
), chosen AS (
  SELECT * FROM (SELECT *, max(file_month) OVER (PARTITION BY operator, aar) AS best FROM files) WHERE file_month = best
), newest AS (
  SELECT operator, max(aar * 12 + file_month) AS n FROM chosen GROUP BY operator
), book AS (
  SELECT c.operator, b.title AS tog_type,
         CASE WHEN starts_with(b.row_label, 'Kundepunktlighed') OR starts_with(b.row_label, 'Kunderettidighed')
                THEN 'actual'
              WHEN starts_with(b.row_label, 'Kontraktkrav') THEN 'target' END AS series,
         c.aar, CASE WHEN b.col = 'År til dato' THEN 'aar_til_dato' ELSE b.col END AS maaned,
         CAST(round_even(TRY_CAST(replace(trim(b.value), ',', '.') AS DECIMAL(38, 12)), 1) AS DOUBLE) AS pct
  FROM blocks b JOIN chosen c USING (path)
  WHERE b.sheet IN ('Kundepunktlighed', 'Kunderettidighed')
), reports AS (
  SELECT regexp_extract(path, '^rapporter/([^/]+)/trafikrapport_([a-zæøå]+)_([0-9]{4})\.pdf$', 1) AS operator,
         CAST(regexp_extract(path, '^rapporter/([^/]+)/trafikrapport_([a-zæøå]+)_([0-9]{4})\.pdf$', 3) AS INTEGER) AS aar,
         list_position(['januar', 'februar', 'marts', 'april', 'maj', 'juni', 'juli', 'august', 'september',
                        'oktober', 'november', 'december'],
                       regexp_extract(path, '^rapporter/([^/]+)/trafikrapport_([a-zæøå]+)_([0-9]{4})\.pdf$', 2))
           AS month,
         unnest(string_split(regexp_replace(text, '-\n', '', 'g'), chr(10))) AS line
  FROM page_text
  WHERE page = 1 AND regexp_full_match(path, 'rapporter/[^/]+/trafikrapport_[a-zæøå]+_[0-9]{4}\.pdf')
), lines AS (
  SELECT *, string_split_regex(trim(line), '\s+') AS tokens FROM reports
), parsed AS (
  SELECT l.operator, l.aar, l.month,
         CASE tokens[1] WHEN 'F&R' THEN 'Fjern- og regionaltog' WHEN 'S-TOG' THEN 'S-tog' WHEN 'KYST' THEN 'Kystbane'
                        WHEN 'LOKAL' THEN 'Lokaltog' ELSE tokens[1] END AS tog_type,
         TRY_CAST(replace(tokens[3], ',', '.') AS DOUBLE) AS pct
  FROM lines l
  WHERE len(tokens) >= 2 AND tokens[2] = 'KUNDEPUNKTLIGHED'
)
SELECT operator, tog_type, series, aar, maaned, pct
FROM book WHERE series IS NOT NULL AND (pct IS NOT NULL OR aar < 2024)
UNION ALL
SELECT p.operator, p.tog_type, 'actual', p.aar,
       ['jan', 'feb', 'mar', 'apr', 'maj', 'jun', 'jul', 'aug', 'sep', 'okt', 'nov', 'dec'][p.month], p.pct
FROM parsed p LEFT JOIN newest n USING (operator)
WHERE n.n IS NULL OR p.aar * 12 + p.month > n.n
