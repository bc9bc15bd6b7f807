SELECT *, arrivals - departures AS net_flow,
       (sum(arrivals - departures) OVER (PARTITION BY station_id ORDER BY day))::bigint AS running_net
FROM (
    SELECT station_id, seen_at::date AS day,
           count(*) FILTER (side = 'start') AS departures, count(*) FILTER (side = 'end') AS arrivals
    FROM trip_sightings
    WHERE station_id IS NOT NULL AND seen_at IS NOT NULL
    GROUP BY ALL
)
