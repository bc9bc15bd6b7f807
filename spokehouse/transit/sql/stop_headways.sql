WITH leaving AS (
    SELECT DISTINCT feed_id, route_id, service_id, direction_id, stop_id,
           departure_time[:-7]::int * 3600 + departure_time[-5:-4]::int * 60 + departure_time[-2:]::int AS departure
    FROM schedule_stop_times
    JOIN schedule_trips USING (feed_id, trip_id)
    WHERE route_id IS NOT NULL AND stop_id IS NOT NULL AND regexp_full_match(departure_time, '\d\d?:[0-5]\d:[0-5]\d')
),
gaps AS (
    SELECT *,
           lead(departure) OVER (PARTITION BY feed_id, route_id, service_id, direction_id, stop_id ORDER BY departure)
              - departure AS gap
    FROM leaving
)
SELECT feed_id, route_id, service_id, direction_id, stop_id, count(*) AS departures, min(departure) AS first_departure,
       max(departure) AS last_departure, avg(gap) AS mean_headway_s, max(gap) AS max_headway_s
FROM gaps
GROUP BY ALL
