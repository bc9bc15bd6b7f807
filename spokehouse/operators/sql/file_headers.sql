-- Every unpacked file with its separator and its raw and normalised column names, which are null if it is headless.
WITH lines AS (
    SELECT * EXCLUDE (header_line),
           regexp_replace(header_line, '^\x{FEFF}', '') AS line,
           IF(len(string_split(line, ';')) > len(string_split(line, ',')), ';', ',') AS separator,
           replace('("(?:[^"]|"")*"|[^",][^,]*|),', ',', separator) AS cell_form
    FROM trip_files
)
SELECT * EXCLUDE (line),
       CASE WHEN line <> '' AND regexp_full_match(line || separator, '(?:' || cell_form || ')*') THEN [
           IF(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell)
           FOR cell IN regexp_extract_all(line || separator, cell_form, 1)
       ] END AS raw_names,
       [trim(regexp_replace(lower(name), '[^\pL\pN_]+', '_', 'g'), '_') FOR name IN raw_names] AS names
FROM lines
