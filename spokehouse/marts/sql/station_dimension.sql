WITH named AS (
    SELECT station_id, station_name FROM trip_sightings WHERE station_name IS NOT NULL
    GROUP BY station_id, yyyymm, station_name
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY yyyymm DESC, count(*) DESC, station_name) = 1
),
placed AS (
    SELECT station_id, lat, lng FROM trip_sightings WHERE is_usable
    GROUP BY station_id, yyyymm, lat, lng
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY yyyymm DESC, count(*) DESC, lat, lng) = 1
),
traffic AS (
    SELECT station_id, count(*) FILTER (side = 'start') AS departures, count(*) FILTER (side = 'end') AS arrivals,
           min(yyyymm) AS first_yyyymm, max(yyyymm) AS last_yyyymm
    FROM trip_sightings WHERE station_id IS NOT NULL
    GROUP BY station_id
)
SELECT station_id, station_name, lat, lng, departures, arrivals, first_yyyymm, last_yyyymm
FROM traffic
LEFT JOIN named USING (station_id)
LEFT JOIN placed USING (station_id)
