SELECT source_id, yyyymm, outcome, count(*) AS records
FROM (
    SELECT source_id, yyyymm, outcome FROM record_trips
    UNION ALL
    SELECT source_id, yyyymm, IF(reason = 'no_header', reason, 'malformed') FROM file_records WHERE reason IS NOT NULL
)
GROUP BY ALL
