-- The bike stations and present stops that lie within a kilometre of each other.
SELECT station_id, departures, feed_id, stop_id, stop_name, location_type,
       2 * 6371000 * asin(least(1, sqrt(
           sin(radians(stop_lat - lat) / 2) ^ 2
           + cos(radians(lat)) * cos(radians(stop_lat)) * sin(radians(stop_lon - lng) / 2) ^ 2
       ))) AS distance_m
FROM station_dimension
JOIN latest_stops ON is_usable AND stop_lat BETWEEN lat - 0.01 AND lat + 0.01
WHERE distance_m <= 1000
