WITH RECURSIVE links AS (
    SELECT start_station_id AS origin, end_station_id AS destination, count(*) AS trips
    FROM current_trips WHERE start_station_id <> end_station_id GROUP BY ALL
),
stations AS (
    SELECT station_id, sum(incoming)::bigint AS trips_in, sum(outgoing)::bigint AS trips_out, count(*) OVER () AS total
    FROM (
        SELECT unnest([origin, destination]) AS station_id,
               unnest([0, trips]) AS incoming, unnest([trips, 0]) AS outgoing
        FROM links
    )
    GROUP BY station_id
),
scores AS (
    SELECT 0 AS step, station_id, 1 / total AS score FROM stations
    UNION ALL (
        WITH senders AS (
            SELECT *, coalesce(sum(score) FILTER (trips_out = 0) OVER (), 0) / total AS spread
            FROM scores JOIN stations USING (station_id) WHERE step < 20
        ),
        passed AS (
            SELECT destination AS station_id, sum(score * trips / trips_out) AS received
            FROM senders JOIN links ON origin = senders.station_id GROUP BY destination
        )
        SELECT step + 1, station_id, 0.15 / total + 0.85 * (coalesce(received, 0) + spread)
        FROM senders LEFT JOIN passed USING (station_id)
    )
)
SELECT station_id, score, trips_in, trips_out FROM scores JOIN stations USING (station_id) WHERE step = 20
