-- Every distinct record of the unpacked files with its cells, and the reason why it is malformed if it is.
SELECT file_id, record_no, record_text, source_id, yyyymm, landed_at, names,
       CASE WHEN names IS NOT NULL AND regexp_full_match(record_text || separator, '(?:' || cell_form || ')*') THEN [
           nullif(IF(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell), '')
           FOR cell IN regexp_extract_all(record_text || separator, cell_form, 1)
       ] END AS cells,
       CASE WHEN names IS NULL THEN 'no_header'
            WHEN cells IS NULL THEN 'bad_quote'
            WHEN len(cells) < len(names) THEN 'too_few'
            WHEN len(cells) > len(names) THEN 'too_many' END AS reason
FROM (SELECT DISTINCT * FROM trip_records WHERE record_text <> '')
LEFT JOIN file_headers USING (file_id)
