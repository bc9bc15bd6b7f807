WITH target AS (
    SELECT * EXCLUDE (load_id, loaded_at, rider_class, duration_s, is_timed, start_usable, end_usable)
    FROM current_trips
),
winners AS (
    SELECT * EXCLUDE (file_id, record_no, landed_at, outcome)
    FROM record_trips
    WHERE outcome = 'loaded' AND ride_id IS NOT NULL
    QUALIFY
        row_number() OVER (PARTITION BY source_id, ride_id ORDER BY landed_at DESC, file_id DESC, record_no DESC) = 1
)
SELECT *, 'kept' AS action FROM target ANTI JOIN winners USING (source_id, ride_id)
UNION ALL
SELECT *, 'updated' FROM winners SEMI JOIN target USING (source_id, ride_id)
UNION ALL
SELECT *, 'inserted' FROM winners ANTI JOIN target USING (source_id, ride_id)
