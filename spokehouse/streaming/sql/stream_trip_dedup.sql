SELECT source_id, ride_id,
       IF(ride_id IS NULL, start_time, NULL) AS start_time,
       IF(ride_id IS NULL, end_time, NULL) AS end_time,
       IF(ride_id IS NULL, start_station_id, NULL) AS start_station_id,
       IF(ride_id IS NULL, end_station_id, NULL) AS end_station_id,
       count(*) AS deliveries, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM trip_history
GROUP BY ALL
