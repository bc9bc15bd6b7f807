WITH stops AS (
    SELECT *, coalesce(location_type, 0) IN (0, 1, 2) AS is_place,
           count(*) OVER (PARTITION BY feed_id, gtfs_snapshot_date, stop_id) AS namesakes,
           list(stop_id) OVER (PARTITION BY feed_id, gtfs_snapshot_date) AS known_ids
    FROM (SELECT DISTINCT * FROM stop_history)
),
routes AS (
    SELECT *, count(*) OVER (PARTITION BY feed_id, gtfs_snapshot_date, route_id) AS namesakes
    FROM (SELECT DISTINCT * FROM route_history)
),
broken AS (
    SELECT feed_id, gtfs_snapshot_date, unnest([
        IF(stop_id IS NULL, 'null_stop_id', NULL),
        IF(stop_id IS NOT NULL AND namesakes > 1, 'duplicate_stop_id', NULL),
        IF(is_place AND stop_name IS NULL, 'missing_name', NULL),
        IF(NOT is_place OR abs(stop_lat) <= 90 AND abs(stop_lon) <= 180 AND NOT (stop_lat = 0 AND stop_lon = 0),
           NULL, 'bad_position'),
        IF(parent_station IS NOT NULL AND NOT list_contains(known_ids, parent_station), 'unknown_parent', NULL),
        IF(location_type IN (2, 3, 4) AND parent_station IS NULL, 'missing_parent', NULL)
    ]) AS rule
    FROM stops
    UNION ALL
    SELECT feed_id, gtfs_snapshot_date, unnest([
        IF(route_id IS NULL, 'null_route_id', NULL),
        IF(route_id IS NOT NULL AND namesakes > 1, 'duplicate_route_id', NULL),
        IF(route_short_name IS NULL AND route_long_name IS NULL, 'missing_route_name', NULL)
    ])
    FROM routes
)
SELECT feed_id, gtfs_snapshot_date, rule, count(*) AS violations FROM broken WHERE rule IS NOT NULL GROUP BY ALL
