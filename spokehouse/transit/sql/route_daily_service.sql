WITH clock_times AS (
    SELECT feed_id, trip_id, time[:-7]::int * 3600 + time[-5:-4]::int * 60 + time[-2:]::int AS second
    FROM (SELECT *, unnest([arrival_time, departure_time]) AS time FROM schedule_stop_times)
    WHERE regexp_full_match(time, '\d\d?:[0-5]\d:[0-5]\d')
),
spans AS (SELECT feed_id, trip_id, min(second) AS starts, max(second) AS ends FROM clock_times GROUP BY ALL),
dated AS (
    SELECT DISTINCT feed_id, route_id, service_date, trip_id, starts, ends
    FROM schedule_trips JOIN spans USING (feed_id, trip_id) JOIN service_calendar_days USING (feed_id, service_id)
    WHERE route_id IS NOT NULL
),
loaded AS (
    SELECT run.*, count(other.trip_id) AS under_way
    FROM dated run
    LEFT JOIN dated other ON run.feed_id = other.feed_id AND run.route_id = other.route_id
          AND run.service_date = other.service_date AND other.starts <= run.starts AND run.starts < other.ends
    GROUP BY ALL
),
spine AS (
    SELECT feed_id, route_id,
           unnest(generate_series(min(service_date), max(service_date), INTERVAL 1 DAY))::date AS service_date
    FROM dated GROUP BY feed_id, route_id
)
SELECT feed_id, route_id, service_date, count(trip_id) AS runs, coalesce(sum(ends - starts), 0) / 3600 AS vehicle_hours,
       coalesce(max(under_way), 0) AS peak_vehicles, service_date + to_seconds(min(starts)) AS first_start,
       service_date + to_seconds(max(ends)) AS last_end
FROM spine LEFT JOIN loaded USING (feed_id, route_id, service_date)
GROUP BY feed_id, route_id, service_date
