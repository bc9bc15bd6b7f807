WITH dockless AS (
    SELECT *, row_number() OVER () AS side_no FROM trip_sightings WHERE station_id IS NULL AND is_usable
),
nearest AS (
    SELECT side_no, dock.station_id,
           2 * 6371000 * asin(least(1, sqrt(
               sin(radians(dock.lat - dockless.lat) / 2) ^ 2
               + cos(radians(dockless.lat)) * cos(radians(dock.lat)) * sin(radians(dock.lng - dockless.lng) / 2) ^ 2
           ))) AS distance_m
    FROM dockless
    JOIN (SELECT DISTINCT yyyymm, station_id FROM trip_sightings) AS used USING (yyyymm)
    JOIN station_dimension AS dock ON dock.station_id = used.station_id AND dock.lat IS NOT NULL
    WHERE distance_m <= 150
    QUALIFY row_number() OVER (PARTITION BY side_no ORDER BY distance_m, dock.station_id) = 1
)
SELECT source_id, yyyymm, ride_id, side, lat, lng, nearest.station_id, distance_m
FROM dockless
LEFT JOIN nearest USING (side_no)
