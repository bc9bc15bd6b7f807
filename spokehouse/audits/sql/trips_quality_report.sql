SELECT source_id, yyyymm, count(*) AS trips,
       count(*) FILTER (ride_id IS NULL) AS no_ride_id,
       count(*) FILTER (start_time IS NULL OR end_time IS NULL) AS no_time,
       count(*) FILTER (start_station_id IS NULL OR end_station_id IS NULL) AS no_station,
       count(*) FILTER (duration_s <= 0) AS not_positive,
       count(*) FILTER (duration_s > 86400) AS over_24h,
       count(*) FILTER (strftime(start_time, '%Y%m') <> yyyymm) AS outside_month,
       count(*) FILTER (NOT (start_usable AND end_usable)) AS bad_position,
       count(*) FILTER (rider_class = 'unknown') AS unknown_rider
FROM current_trips
GROUP BY source_id, yyyymm
