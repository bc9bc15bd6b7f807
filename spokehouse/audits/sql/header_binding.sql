WITH wanted AS (
    -- The header names that publishers have used for each field, in order of priority.
    SELECT file_id, raw_names, names, unnest(map_entries(MAP {
        'ride_id': ['ride_id', 'trip_id'],
        'rideable_type': ['rideable_type', 'bike_type'],
        'start_time': ['started_at', 'start_time', 'starttime'],
        'end_time': ['ended_at', 'end_time', 'stoptime', 'stop_time'],
        'start_station_id': ['start_station_id', 'start_station_number', 'start_station_code', 'start_station_id_id'],
        'start_station_name': ['start_station_name', 'start_station'],
        'end_station_id': ['end_station_id', 'end_station_number', 'end_station_code', 'end_station_id_id'],
        'end_station_name': ['end_station_name', 'end_station'],
        'start_lat': ['start_lat', 'start_latitude', 'start_station_latitude'],
        'start_lng': ['start_lng', 'start_longitude', 'start_station_longitude'],
        'end_lat': ['end_lat', 'end_latitude', 'end_station_latitude'],
        'end_lng': ['end_lng', 'end_longitude', 'end_station_longitude'],
        'member_type': ['member_casual', 'usertype', 'member_type']
    })) AS accepted
    FROM file_headers
),
bound AS (
    SELECT *, [name FOR name IN accepted.value IF list_contains(names, name)][1] AS chosen FROM wanted
)
SELECT file_id, accepted.key AS field, list_position(names, chosen)::int AS position, raw_names[position] AS raw_name,
       list_position(accepted.value, chosen)::int AS name_rank,
       IF(chosen IS NULL, 0, len([name FOR name IN names IF list_contains(accepted.value, name)]) - 1)::int AS shadowed
FROM bound
