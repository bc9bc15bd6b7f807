WITH written AS (
    SELECT header_normalize.file_id, position, normal_name, nullif(trim(cells[position], ' '), '') AS bare,
           regexp_matches(bare, '^[+-]?0\d') AS is_padded
    FROM header_normalize
    LEFT JOIN file_records ON file_records.file_id = header_normalize.file_id AND reason IS NULL
),
detected AS (
    SELECT file_id, position, normal_name, count(bare) AS value_count,
           CASE WHEN count(bare) = 0 THEN 'empty'
                WHEN bool_and(lower(bare) IN ('true', 'false')) THEN 'boolean'
                WHEN bool_and(regexp_full_match(bare, '[+-]?\d{1,18}') AND NOT is_padded) THEN 'bigint'
                WHEN bool_and(regexp_full_match(bare, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND NOT is_padded)
                    THEN 'double'
                WHEN count(try_cast(left(bare, 10) AS date)) < count(bare) THEN 'string'
                WHEN bool_and(regexp_full_match(bare, '\d{4}-\d\d-\d\d')) THEN 'date'
                WHEN bool_and(regexp_full_match(bare, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'))
                    THEN 'timestamp'
                ELSE 'string' END AS detected_type
    FROM written
    GROUP BY file_id, position, normal_name
)
SELECT *, count(DISTINCT nullif(detected_type, 'empty')) OVER (PARTITION BY normal_name) > 1 AS drifts
FROM detected
