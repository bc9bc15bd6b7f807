-- One row per well-formed record and trip field: its text, its typed value and whether the text is invalid.
SELECT file_id, record_no, source_id, yyyymm, landed_at, field,
       cells[position] AS raw_value,
       nullif(trim(raw_value, ' '), '') AS bare,
       CASE WHEN regexp_full_match(bare, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
            THEN try_cast(bare AS timestamp) END AS as_time,
       CASE WHEN regexp_full_match(bare, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN try_cast(bare AS double) END AS as_number,
       bare IS NOT NULL AND CASE WHEN field IN ('start_time', 'end_time') THEN as_time IS NULL
                                 WHEN field IN ('start_lat', 'start_lng', 'end_lat', 'end_lng') THEN as_number IS NULL
                                 ELSE false END AS is_invalid
FROM file_records
JOIN header_binding USING (file_id)
WHERE reason IS NULL
