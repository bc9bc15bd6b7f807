WITH reread AS (
    SELECT *,
           CASE WHEN field LIKE '%time' AND regexp_full_match(bare, '\d\d?/\d\d?/\d{4} \d\d?:\d\d(:\d\d)?')
                THEN try_strptime(bare, ['%m/%d/%Y %H:%M', '%m/%d/%Y %H:%M:%S']) END AS lenient_time,
           lenient_time IS NOT NULL OR field NOT LIKE '%time' AND bare IN ('\N', 'NULL') AS is_allowed
    FROM record_values
    WHERE is_invalid
),
recovered AS (
    SELECT file_id, record_no, max(lenient_time) FILTER (field = 'start_time') AS lenient_start,
           max(lenient_time) FILTER (field = 'end_time') AS lenient_end
    FROM reread
    GROUP BY file_id, record_no
    HAVING bool_and(is_allowed)
)
SELECT record_trips.* EXCLUDE (landed_at, outcome)
       REPLACE (coalesce(start_time, lenient_start) AS start_time, coalesce(end_time, lenient_end) AS end_time)
FROM record_trips
JOIN recovered USING (file_id, record_no)
WHERE coalesce(record_trips.end_time, lenient_end, TIMESTAMP '2011-01-01') >= TIMESTAMP '2011-01-01'
