WITH dates AS (
    SELECT *, row_number() OVER by_date AS date_no, lead(gtfs_snapshot_date) OVER by_date AS next_date
    FROM (SELECT DISTINCT feed_id, gtfs_snapshot_date FROM route_history)
    WINDOW by_date AS (PARTITION BY feed_id ORDER BY gtfs_snapshot_date)
),
routes AS (
    SELECT * FROM route_history JOIN dates USING (feed_id, gtfs_snapshot_date) WHERE route_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY feed_id, date_no, route_id ORDER BY agency_id, route_short_name, route_long_name, route_type
    ) = 1
),
runs AS (
    SELECT *, date_no - row_number() OVER (
        PARTITION BY feed_id, route_id, agency_id, route_short_name, route_long_name, route_type ORDER BY date_no
    ) AS run
    FROM routes
)
SELECT feed_id, route_id, (row_number() OVER (PARTITION BY feed_id, route_id ORDER BY min(date_no)))::int AS version,
       min(gtfs_snapshot_date) AS valid_from, last(next_date ORDER BY date_no) AS valid_to,
       agency_id, route_short_name, route_long_name, route_type
FROM runs
GROUP BY feed_id, route_id, agency_id, route_short_name, route_long_name, route_type, run
