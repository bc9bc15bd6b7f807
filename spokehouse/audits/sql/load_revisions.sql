WITH loads AS (
    SELECT *, lag(loaded_at) OVER (PARTITION BY source_id, yyyymm ORDER BY loaded_at) AS previous_loaded_at
    FROM (SELECT DISTINCT source_id, yyyymm, loaded_at FROM trip_history)
    QUALIFY previous_loaded_at IS NOT NULL
),
later AS (
    SELECT loads AS load, trip.* EXCLUDE (load_id, loaded_at)
    FROM loads JOIN trip_history trip USING (source_id, yyyymm, loaded_at)
),
earlier AS (
    SELECT loads AS load, trip.* EXCLUDE (load_id, loaded_at)
    FROM loads JOIN trip_history trip USING (source_id, yyyymm)
    WHERE trip.loaded_at = previous_loaded_at
),
rides AS (
    SELECT load, ride_id, count(*) FILTER (fate = 'same') AS same, count(*) FILTER (fate = 'added') AS added,
           count(*) FILTER (fate = 'removed') AS removed
    FROM (
        SELECT *, 'same' AS fate FROM (FROM later INTERSECT ALL FROM earlier)
        UNION ALL SELECT *, 'added' FROM (FROM later EXCEPT ALL FROM earlier)
        UNION ALL SELECT *, 'removed' FROM (FROM earlier EXCEPT ALL FROM later)
    )
    GROUP BY ALL
)
SELECT load.source_id, load.yyyymm, load.loaded_at, load.previous_loaded_at,
       sum(same)::bigint AS rows_same, sum(added)::bigint AS rows_added, sum(removed)::bigint AS rows_removed,
       count(ride_id) FILTER (added > 0 AND removed > 0) AS rides_changed
FROM rides
GROUP BY ALL
