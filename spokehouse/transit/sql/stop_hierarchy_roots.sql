WITH RECURSIVE stops AS (
    SELECT feed_id, gtfs_snapshot_date, stop_id, min(parent_station) AS parent
    FROM stop_history WHERE stop_id IS NOT NULL GROUP BY ALL
),
chains AS (
    SELECT feed_id, gtfs_snapshot_date, [stop_id] AS path, parent FROM stops
    UNION ALL
    SELECT feed_id, gtfs_snapshot_date, list_append(path, stops.stop_id), stops.parent
    FROM chains JOIN stops USING (feed_id, gtfs_snapshot_date)
    WHERE stops.stop_id = chains.parent AND NOT list_contains(path, stops.stop_id)
)
SELECT feed_id, gtfs_snapshot_date, path[1] AS stop_id,
       CASE WHEN parent IS NULL THEN 'ok' WHEN list_contains(path, parent) THEN 'cycle' ELSE 'orphan' END AS status,
       IF(parent IS NULL, path[-1], NULL) AS root_stop_id, IF(parent IS NULL, len(path) - 1, NULL)::int AS depth
FROM chains
QUALIFY row_number() OVER (PARTITION BY feed_id, gtfs_snapshot_date, path[1] ORDER BY len(path) DESC) = 1
