SELECT source_id, ride_id, count(*) AS row_count,
       count(DISTINCT row(rideable_type, start_time, end_time, start_station_id, start_station_name, end_station_id,
                          end_station_name, start_lat, start_lng, end_lat, end_lng, member_type)) AS versions,
       min(yyyymm) AS first_yyyymm, max(yyyymm) AS last_yyyymm,
       CASE WHEN versions > 1 THEN 'conflict'
            WHEN first_yyyymm <> last_yyyymm THEN 'cross_month'
            ELSE 'repeat' END AS kind
FROM current_trips
WHERE ride_id IS NOT NULL
GROUP BY source_id, ride_id
HAVING count(*) > 1
