-- Every well-formed record in the trip schema, with its outcome.
SELECT file_id, record_no,
       max(raw_value) FILTER (field = 'ride_id') AS ride_id,
       max(raw_value) FILTER (field = 'rideable_type') AS rideable_type,
       max(as_time) FILTER (field = 'start_time') AS start_time,
       max(as_time) FILTER (field = 'end_time') AS end_time,
       max(raw_value) FILTER (field = 'start_station_id') AS start_station_id,
       max(raw_value) FILTER (field = 'start_station_name') AS start_station_name,
       max(raw_value) FILTER (field = 'end_station_id') AS end_station_id,
       max(raw_value) FILTER (field = 'end_station_name') AS end_station_name,
       max(as_number) FILTER (field = 'start_lat') AS start_lat,
       max(as_number) FILTER (field = 'start_lng') AS start_lng,
       max(as_number) FILTER (field = 'end_lat') AS end_lat,
       max(as_number) FILTER (field = 'end_lng') AS end_lng,
       max(raw_value) FILTER (field = 'member_type') AS member_type,
       yyyymm, source_id, landed_at,
       CASE WHEN bool_or(is_invalid) THEN 'invalid'
            WHEN max(as_time) FILTER (field = 'end_time') < TIMESTAMP '2011-01-01' THEN 'too_old'
            ELSE 'loaded' END AS outcome
FROM record_values
GROUP BY file_id, record_no, yyyymm, source_id, landed_at
