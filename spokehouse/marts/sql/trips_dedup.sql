SELECT * EXCLUDE (load_id, loaded_at, is_current), count(*) AS copies
FROM (SELECT *, loaded_at = max(loaded_at) OVER (PARTITION BY source_id, yyyymm) AS is_current FROM trip_history)
GROUP BY ALL
HAVING bool_or(is_current)
