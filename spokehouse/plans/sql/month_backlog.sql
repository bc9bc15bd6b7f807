SELECT source_id, yyyymm, IF(loaded_at IS NULL, 'never_loaded', 'stale') AS reason, archive_id,
       archive_id IS NOT NULL
           AND row_number() OVER (PARTITION BY source_id, archive_id IS NULL ORDER BY yyyymm DESC) <= 2 AS in_next_run
FROM (
    SELECT source_id, strftime(unnest(range(DATE '2023-01-01', DATE '2025-01-01', INTERVAL 1 MONTH)), '%Y%m') AS yyyymm
    FROM (SELECT source_id FROM trip_archives UNION SELECT source_id FROM trip_history)
)
LEFT JOIN chosen_archives USING (source_id, yyyymm)
LEFT JOIN (SELECT source_id, yyyymm, max(loaded_at) AS loaded_at FROM trip_history GROUP BY ALL)
    USING (source_id, yyyymm)
WHERE loaded_at IS NULL OR landed_at > loaded_at
