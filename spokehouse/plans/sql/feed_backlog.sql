WITH landed AS (
    SELECT feed_id, try_cast(file_name[6:15] AS date) AS gtfs_snapshot_date, archive_id
    FROM feed_archives
    WHERE regexp_full_match(file_name, 'FEED_\d{4}-\d\d-\d\d\.zip') AND year(gtfs_snapshot_date) > 0
    QUALIFY row_number() OVER (PARTITION BY feed_id, gtfs_snapshot_date ORDER BY landed_at DESC, archive_id DESC) = 1
),
wanted AS (
    SELECT feed_id, gtfs_snapshot_date FROM landed
    UNION
    SELECT feed_id, unnest(generate_series(DATE '2024-12-02', DATE '2025-01-06', INTERVAL 7 DAYS))::date
    FROM (
        SELECT feed_id FROM feed_archives UNION SELECT feed_id FROM stop_history UNION SELECT feed_id FROM route_history
    )
),
checked AS (
    SELECT *,
           (feed_id, gtfs_snapshot_date) IN (SELECT feed_id, gtfs_snapshot_date FROM stop_history) AS has_stops,
           (feed_id, gtfs_snapshot_date) IN (SELECT feed_id, gtfs_snapshot_date FROM route_history) AS has_routes
    FROM wanted LEFT JOIN landed USING (feed_id, gtfs_snapshot_date)
)
SELECT feed_id, gtfs_snapshot_date,
       IF(has_stops OR has_routes, 'partly_loaded', IF(archive_id IS NULL, 'not_landed', 'never_loaded')) AS reason,
       archive_id, has_stops, has_routes
FROM checked
WHERE NOT (has_stops AND has_routes)
