SELECT station_id, feed_id, stop_id, stop_name, distance_m,
       count(*) FILTER (distance_m <= 400) OVER (PARTITION BY station_id) AS stops_within_400m
FROM station_dimension
LEFT JOIN (SELECT * FROM station_stop_distances WHERE coalesce(location_type, 0) = 0) USING (station_id)
WHERE lat IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY distance_m, feed_id, stop_id) = 1
