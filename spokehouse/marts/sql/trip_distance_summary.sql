WITH measured AS (
    SELECT yyyymm, rideable_type, start_lat = end_lat AND start_lng = end_lng AS is_stationary,
           2 * 6371 * asin(least(1, sqrt(
               sin(radians(end_lat - start_lat) / 2) ^ 2
               + cos(radians(start_lat)) * cos(radians(end_lat)) * sin(radians(end_lng - start_lng) / 2) ^ 2
           ))) AS km,
           km / duration_s * 3600 AS kmh
    FROM current_trips
    WHERE start_usable AND end_usable AND is_timed
)
SELECT yyyymm, rideable_type, count(*) AS trips, sum(km) AS total_km, count(*) FILTER (is_stationary) AS stationary,
       count(*) FILTER (kmh > 40) AS too_fast, median(kmh) FILTER (NOT is_stationary AND kmh <= 40) AS median_kmh
FROM measured
GROUP BY yyyymm, rideable_type
