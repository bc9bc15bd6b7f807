SELECT source_id, yyyymm, coalesce(status, 'missing') AS status, archive_id, file_name, landed_at,
       coalesce(candidates, 0) AS candidates
FROM (
    SELECT source_id, strftime(unnest(range(DATE '2022-07-01', DATE '2025-01-01', INTERVAL 1 MONTH)), '%Y%m') AS yyyymm
    FROM (SELECT DISTINCT source_id FROM trip_archives)
)
LEFT JOIN chosen_archives USING (source_id, yyyymm)
