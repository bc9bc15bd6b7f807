WITH paused AS (
    SELECT *, epoch_us(started_at) - lag(epoch_us(started_at)) OVER (PARTITION BY uri ORDER BY started_at, load_id)
                  AS pause_us
    FROM load_log
),
numbered AS (
    SELECT *, count(*) FILTER (pause_us > 30 * 60e6) OVER (PARTITION BY uri ORDER BY started_at, load_id) AS run
    FROM paused
),
runs AS (
    SELECT uri, run, first(load_id ORDER BY started_at, load_id) AS first_load_id, min(started_at) AS first_started_at,
           count(*) AS attempts, count(*) FILTER (status = 'SUCCEEDED') > 0 AS succeeded
    FROM numbered
    GROUP BY uri, run
)
SELECT first_load_id, uri, first_started_at, attempts, succeeded, attempts >= 3 AND NOT succeeded AS exhausted,
       NOT EXISTS (SELECT 1 FROM runs AS later WHERE later.uri = runs.uri AND later.run >= runs.run AND later.succeeded)
           AS needs_restart
FROM runs
