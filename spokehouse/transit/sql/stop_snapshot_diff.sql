WITH steps AS (
    SELECT feed_id, day, lag(day) OVER (PARTITION BY feed_id ORDER BY day) AS previous_date
    FROM (SELECT DISTINCT feed_id, gtfs_snapshot_date AS day FROM stop_history)
    QUALIFY previous_date IS NOT NULL
),
sides AS (SELECT * FROM steps JOIN snapshot_stops USING (feed_id))
SELECT feed_id, day AS gtfs_snapshot_date, stop_id, previous_date,
       CASE WHEN was.is_usable IS NULL THEN 'added'
            WHEN now.is_usable IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       [name FOR name IN [
           IF(was.stop_name IS DISTINCT FROM now.stop_name, 'stop_name', NULL),
           IF(was.stop_lat IS DISTINCT FROM now.stop_lat, 'stop_lat', NULL),
           IF(was.stop_lon IS DISTINCT FROM now.stop_lon, 'stop_lon', NULL),
           IF(was.location_type IS DISTINCT FROM now.location_type, 'location_type', NULL),
           IF(was.parent_station IS DISTINCT FROM now.parent_station, 'parent_station', NULL)
       ] IF name IS NOT NULL AND change = 'changed'] AS changed_columns,
       CASE WHEN was.is_usable AND now.is_usable THEN 2 * 6371000 * asin(least(1, sqrt(
           sin(radians(now.stop_lat - was.stop_lat) / 2) ^ 2
           + cos(radians(was.stop_lat)) * cos(radians(now.stop_lat)) * sin(radians(now.stop_lon - was.stop_lon) / 2) ^ 2
       ))) END AS moved_m
FROM (SELECT * FROM sides WHERE gtfs_snapshot_date = previous_date) AS was
FULL JOIN (SELECT * FROM sides WHERE gtfs_snapshot_date = day) AS now USING (feed_id, day, previous_date, stop_id)
WHERE change <> 'changed' OR len(changed_columns) > 0
