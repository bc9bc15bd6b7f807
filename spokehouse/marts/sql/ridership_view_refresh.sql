SELECT yyyymm, rider_class, rideable_type, count(*) AS trips, count(*) FILTER (is_timed) AS timed_trips,
       coalesce(sum(duration_s / 60) FILTER (is_timed), 0) AS total_minutes
FROM current_trips
GROUP BY yyyymm, rider_class, rideable_type
