WITH trip_days AS (
    SELECT day, greatest(start_time, day::timestamp) AS out_at, end_time AS back_at
    FROM (SELECT *, unnest(list_distinct([start_time::date, end_time::date])) AS day FROM current_trips WHERE is_timed)
    WHERE end_time > day::timestamp
),
instants AS (
    SELECT day, instant, count(*) AS trips_under_way, count(*) FILTER (out_at <= instant AND instant < back_at) AS bikes
    FROM (SELECT DISTINCT day, out_at AS instant FROM trip_days)
    JOIN trip_days USING (day)
    GROUP BY day, instant
)
SELECT day, trips_under_way, bikes AS peak_bikes, instant AS peak_at
FROM instants
QUALIFY row_number() OVER (PARTITION BY day ORDER BY bikes DESC, instant) = 1
