SELECT start_station_id, date_trunc('hour', start_time) AS hour_start, count(*) AS departures
FROM (SELECT DISTINCT source_id, ride_id, start_station_id, start_time FROM trip_history)
WHERE start_station_id IS NOT NULL AND start_time IS NOT NULL
GROUP BY ALL
