-- One row per stop of every snapshot.
SELECT *, coalesce(abs(stop_lat) <= 90 AND abs(stop_lon) <= 180 AND NOT (stop_lat = 0 AND stop_lon = 0), false)
              AS is_usable
FROM stop_history
WHERE stop_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY feed_id, gtfs_snapshot_date, stop_id
    ORDER BY stop_name, stop_lat, stop_lon, location_type, parent_station
) = 1
