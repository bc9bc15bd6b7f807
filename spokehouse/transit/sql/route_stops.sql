-- The stops at which some run of a route calls.
SELECT DISTINCT feed_id, route_id, stop_id
FROM schedule_trips
JOIN schedule_stop_times USING (feed_id, trip_id)
WHERE route_id IS NOT NULL AND stop_id IS NOT NULL
