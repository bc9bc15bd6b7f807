WITH RECURSIVE aliases AS (
    SELECT start_station_id AS station_id, nullif(lower(trim(start_station_name, ' ')), '') AS name FROM trip_history
    UNION
    SELECT end_station_id, nullif(lower(trim(end_station_name, ' ')), '') FROM trip_history
),
reached AS (
    SELECT station_id, station_id AS other_id FROM aliases WHERE station_id IS NOT NULL
    UNION
    SELECT reached.station_id, namesake.station_id
    FROM reached
    JOIN aliases ON aliases.station_id = reached.other_id
    JOIN aliases AS namesake ON namesake.name = aliases.name AND namesake.station_id IS NOT NULL
)
SELECT station_id, min(other_id) AS group_id, count(DISTINCT other_id) AS group_size FROM reached GROUP BY station_id
