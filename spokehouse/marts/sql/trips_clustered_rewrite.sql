SELECT yyyymm, start_station_id, count(*) AS row_count, count(DISTINCT load_id) AS loads,
       min(start_time) AS first_start, max(start_time) AS last_start
FROM trip_history
GROUP BY yyyymm, start_station_id
