WITH calls AS (
    SELECT DISTINCT *, regexp_full_match(arrival_time, '\d\d?:[0-5]\d:[0-5]\d') AS arrival_fits,
                    regexp_full_match(departure_time, '\d\d?:[0-5]\d:[0-5]\d') AS departure_fits
    FROM schedule_stop_times
),
timed AS (
    SELECT feed_id, trip_id, stop_sequence::int AS sequence,
           lpad(IF(arrival_fits, arrival_time, departure_time), 8, '0') AS reached,
           lpad(IF(departure_fits, departure_time, arrival_time), 8, '0') AS left_at
    FROM calls
    WHERE (arrival_fits OR departure_fits) AND regexp_full_match(stop_sequence, ' *[+-]?\d{1,9} *')
),
runs AS (SELECT DISTINCT * FROM schedule_trips),
routes AS (
    SELECT * FROM route_history QUALIFY gtfs_snapshot_date = max(gtfs_snapshot_date) OVER (PARTITION BY feed_id)
),
broken AS (
    SELECT feed_id, 'unknown_trip' AS rule FROM calls ANTI JOIN runs USING (feed_id, trip_id)
    UNION ALL
    SELECT feed_id, 'unknown_stop' FROM calls ANTI JOIN latest_stops USING (feed_id, stop_id)
    UNION ALL
    SELECT feed_id, 'garbled_arrival' FROM calls WHERE NOT arrival_fits
    UNION ALL
    SELECT feed_id, 'garbled_departure' FROM calls WHERE NOT departure_fits
    UNION ALL
    SELECT feed_id, 'leaves_before_arriving' FROM calls
    WHERE arrival_fits AND departure_fits AND lpad(departure_time, 8, '0') < lpad(arrival_time, 8, '0')
    UNION ALL
    SELECT feed_id, 'goes_back_in_time' FROM timed c
    WHERE reached < (SELECT first(left_at ORDER BY sequence DESC, left_at DESC) FROM timed p
                     WHERE p.feed_id = c.feed_id AND p.trip_id = c.trip_id AND p.sequence < c.sequence)
    UNION ALL
    SELECT feed_id, 'unknown_route' FROM runs ANTI JOIN routes USING (feed_id, route_id)
    UNION ALL
    SELECT feed_id, 'trip_without_calls' FROM runs ANTI JOIN calls USING (feed_id, trip_id)
)
SELECT feed_id, rule, count(*) AS violations FROM broken GROUP BY feed_id, rule
