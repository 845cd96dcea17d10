-- Properly named projection files, tagged with dataset and vintage, fuel names harmonised (DuckDB).
SELECT regexp_extract(file_name, '^(bestand|salg|udledninger)_(kf[0-9]{2})\.csv$', 1) AS dataset,
       regexp_extract(file_name, '^(bestand|salg|udledninger)_(kf[0-9]{2})\.csv$', 2) AS vintage,
       sektor, type, underkat,
       trim(regexp_replace(CASE drivmiddel WHEN 'Total' THEN 'Drivmidler i alt' WHEN 'Øvrige' THEN 'Oevrige'
                                ELSE drivmiddel END, '\s+', ' ', 'g')) AS drivmiddel,
       aar, vaerdi
FROM forecast_rows
WHERE regexp_full_match(file_name, '(bestand|salg|udledninger)_(kf[0-9]{2})\.csv')
