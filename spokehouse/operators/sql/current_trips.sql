-- The rows of each source and month's latest load, with the measures that several statements share.
SELECT *,
       CASE WHEN lower(trim(member_type, ' ')) IN ('member', 'subscriber') THEN 'member'
            WHEN lower(trim(member_type, ' ')) IN ('casual', 'customer') THEN 'casual'
            ELSE 'unknown' END AS rider_class,
       (epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS duration_s,
       coalesce(duration_s > 0 AND duration_s <= 86400, false) AS is_timed,
       coalesce(abs(start_lat) <= 90 AND abs(start_lng) <= 180 AND NOT (start_lat = 0 AND start_lng = 0), false)
           AS start_usable,
       coalesce(abs(end_lat) <= 90 AND abs(end_lng) <= 180 AND NOT (end_lat = 0 AND end_lng = 0), false) AS end_usable
FROM trip_history
QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY source_id, yyyymm)
