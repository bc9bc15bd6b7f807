SELECT latest_stops.* EXCLUDE (is_usable), first_snapshot_date, snapshots
FROM latest_stops
JOIN (
    SELECT feed_id, stop_id, min(gtfs_snapshot_date) AS first_snapshot_date, count(*) AS snapshots
    FROM snapshot_stops GROUP BY ALL
) USING (feed_id, stop_id)
