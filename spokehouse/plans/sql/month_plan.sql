WITH runs AS (
    SELECT run_date, unnest(['202301', '202207', '202410']) AS start_yyyymm, unnest([2, 24, 2]) AS max_months
    FROM (SELECT DISTINCT started_at::date AS run_date FROM load_log)
),
latest AS (
    SELECT *, strftime(run_date - to_months(unnest(range(1, max_months + 1))::int), '%Y%m') AS yyyymm FROM runs
)
SELECT *, (row_number() OVER (PARTITION BY run_date, start_yyyymm ORDER BY yyyymm))::int AS position
FROM latest
WHERE yyyymm >= start_yyyymm
