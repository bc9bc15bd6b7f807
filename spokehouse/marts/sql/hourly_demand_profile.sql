WITH started AS (
    SELECT *, (isodow(start_time) - 1) * 24 + hour(start_time) AS cell FROM current_trips WHERE start_time IS NOT NULL
)
SELECT rider_class, (cell // 24 + 1)::int AS weekday, (cell % 24)::int AS hour, count(start_time) AS trips,
       count(start_time) / sum(count(start_time)) OVER (PARTITION BY rider_class) AS share,
       median(duration_s / 60) FILTER (is_timed) AS median_minutes
FROM (SELECT rider_class, unnest(range(168)) AS cell FROM (SELECT DISTINCT rider_class FROM started))
LEFT JOIN started USING (rider_class, cell)
GROUP BY rider_class, cell
