WITH started AS (SELECT *, start_time::date AS day FROM current_trips WHERE start_time IS NOT NULL),
places AS (
    SELECT day, start_lat AS lat, start_lng AS lng FROM started WHERE start_usable
    UNION
    SELECT day, end_lat, end_lng FROM started WHERE end_usable
),
in_force AS (
    SELECT day, feed_id, max(gtfs_snapshot_date) AS gtfs_snapshot_date
    FROM (SELECT DISTINCT day FROM started)
    JOIN (SELECT DISTINCT feed_id, gtfs_snapshot_date FROM stop_history) ON gtfs_snapshot_date <= day
    GROUP BY day, feed_id
),
close_by AS (
    SELECT DISTINCT lat, lng, feed_id, gtfs_snapshot_date
    FROM (SELECT DISTINCT lat, lng FROM places)
    JOIN stop_history ON stop_lat BETWEEN lat - 0.002 AND lat + 0.002
    WHERE coalesce(location_type, 0) IN (0, 1)
      AND abs(stop_lat) <= 90 AND abs(stop_lon) <= 180 AND NOT (stop_lat = 0 AND stop_lon = 0)
      AND 2 * 6371000 * asin(least(1, sqrt(
              sin(radians(stop_lat - lat) / 2) ^ 2
              + cos(radians(lat)) * cos(radians(stop_lat)) * sin(radians(stop_lon - lng) / 2) ^ 2
          ))) <= 150
),
near AS (
    SELECT DISTINCT day, lat, lng
    FROM places JOIN close_by USING (lat, lng) JOIN in_force USING (day, feed_id, gtfs_snapshot_date)
)
SELECT yyyymm, count(*) AS trips, count(origin.day) AS starts_near, count(destination.day) AS ends_near,
       count(*) FILTER (origin.day = destination.day) AS both_near
FROM started
LEFT JOIN near AS origin ON origin.day = started.day AND origin.lat = start_lat AND origin.lng = start_lng
LEFT JOIN near AS destination
    ON destination.day = started.day AND destination.lat = end_lat AND destination.lng = end_lng
GROUP BY yyyymm
