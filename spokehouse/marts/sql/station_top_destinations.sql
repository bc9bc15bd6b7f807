SELECT start_station_id,
       (row_number() OVER (PARTITION BY start_station_id ORDER BY count(*) DESC, end_station_id))::int AS rank,
       end_station_id, count(*) AS trips, count(*) / sum(count(*)) OVER (PARTITION BY start_station_id) AS share,
       avg(duration_s / 60) FILTER (is_timed) AS mean_minutes
FROM current_trips
WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL
GROUP BY start_station_id, end_station_id
QUALIFY rank <= 3
