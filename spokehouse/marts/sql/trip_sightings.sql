-- The start and the end of every current trip, as a row each.
SELECT source_id, yyyymm, ride_id, unnest(['start', 'end']) AS side,
       unnest([start_station_id, end_station_id]) AS station_id,
       unnest([start_station_name, end_station_name]) AS station_name,
       unnest([start_lat, end_lat]) AS lat, unnest([start_lng, end_lng]) AS lng,
       unnest([start_usable, end_usable]) AS is_usable, unnest([start_time, end_time]) AS seen_at
FROM current_trips
