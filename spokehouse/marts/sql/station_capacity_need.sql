SELECT station_id, day, greatest(-min(stock), 0) AS bikes_needed, greatest(max(stock), 0) AS free_docks_needed,
       first(seen_at ORDER BY stock, seen_at) FILTER (stock < 0) AS emptiest_at,
       first(seen_at ORDER BY stock DESC, seen_at) FILTER (stock > 0) AS fullest_at
FROM (
    SELECT station_id, seen_at::date AS day, seen_at,
           (sum(IF(side = 'end', 1, -1)) OVER (PARTITION BY station_id, day ORDER BY seen_at))::bigint AS stock
    FROM trip_sightings
    WHERE station_id IS NOT NULL AND seen_at IS NOT NULL
)
GROUP BY ALL
