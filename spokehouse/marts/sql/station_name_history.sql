WITH monthly AS (
    SELECT station_id, yyyymm, trim(station_name, ' ') AS name
    FROM trip_sightings
    WHERE station_id IS NOT NULL AND name <> ''
    GROUP BY station_id, yyyymm, name
    QUALIFY row_number() OVER (PARTITION BY station_id, yyyymm ORDER BY count(*) DESC, name) = 1
),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY yyyymm)
              - row_number() OVER (PARTITION BY station_id, name ORDER BY yyyymm) AS run
    FROM monthly
)
SELECT station_id, (row_number() OVER (PARTITION BY station_id ORDER BY min(yyyymm)))::int AS version,
       name AS station_name, min(yyyymm) AS first_yyyymm, max(yyyymm) AS last_yyyymm, count(*) AS months
FROM runs
GROUP BY station_id, name, run
