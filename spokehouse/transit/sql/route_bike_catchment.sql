WITH routes AS (
    SELECT DISTINCT feed_id, route_id FROM route_history AS listed
    WHERE route_id IS NOT NULL
      AND gtfs_snapshot_date = (SELECT max(gtfs_snapshot_date) FROM route_history WHERE feed_id = listed.feed_id)
),
located AS (
    SELECT feed_id, route_id, count(*) AS stops
    FROM route_stops JOIN latest_stops USING (feed_id, stop_id) WHERE is_usable GROUP BY ALL
),
walkable AS (
    SELECT feed_id, route_id, count(*) AS stations, sum(departures)::bigint AS departures
    FROM (
        SELECT DISTINCT feed_id, route_id, station_id, departures
        FROM route_stops JOIN station_stop_distances USING (feed_id, stop_id) WHERE distance_m <= 400
    )
    GROUP BY feed_id, route_id
)
SELECT feed_id, route_id, coalesce(stops, 0) AS stops, coalesce(stations, 0) AS stations,
       coalesce(departures, 0) AS departures
FROM routes
LEFT JOIN located USING (feed_id, route_id)
LEFT JOIN walkable USING (feed_id, route_id)
