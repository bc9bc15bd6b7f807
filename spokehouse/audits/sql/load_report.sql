WITH counted AS (
    SELECT load_id, count(*) AS row_count, count(*) FILTER (loaded_at = latest) AS current_rows
    FROM (SELECT *, max(loaded_at) OVER (PARTITION BY source_id, yyyymm) AS latest FROM trip_history)
    GROUP BY load_id
)
SELECT loads.load_id, status, coalesce(row_count, 0) AS row_count, coalesce(current_rows, 0) AS current_rows,
       CASE WHEN load_log.load_id IS NULL THEN 'unlogged'
            WHEN status = 'SUCCEEDED' THEN IF(counted.load_id IS NULL, 'empty', 'ok')
            ELSE IF(counted.load_id IS NULL, 'failed_clean', 'rows_despite_failure') END AS finding
FROM (SELECT load_id FROM trip_history UNION SELECT load_id FROM load_log WHERE source_id IS NOT NULL) AS loads
LEFT JOIN counted ON counted.load_id = loads.load_id
LEFT JOIN load_log ON load_log.load_id = loads.load_id
