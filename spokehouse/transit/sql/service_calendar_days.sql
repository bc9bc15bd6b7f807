WITH periods AS (
    SELECT *, try_strptime(trim(start_date, ' '), '%Y%m%d') AS first,
           try_strptime(trim(end_date, ' '), '%Y%m%d') AS last
    FROM schedule_calendar
    WHERE regexp_full_match(start_date, ' *\d{8} *') AND regexp_full_match(end_date, ' *\d{8} *')
),
regular AS (
    SELECT feed_id, service_id, day::date AS service_date
    FROM periods, unnest(generate_series(first, last, INTERVAL 1 DAY)) AS days(day)
    WHERE trim([monday, tuesday, wednesday, thursday, friday, saturday, sunday][isodow(day)], ' ') = '1'
),
exceptions AS (
    SELECT feed_id, service_id, try_strptime(trim(date, ' '), '%Y%m%d')::date AS service_date,
           trim(exception_type, ' ') AS kind
    FROM schedule_calendar_dates
    WHERE regexp_full_match(date, ' *\d{8} *')
),
offered AS (
    SELECT *, false AS by_exception FROM regular
    UNION SELECT *, true FROM (SELECT * EXCLUDE (kind) FROM exceptions WHERE kind = '1' EXCEPT FROM regular)
)
SELECT * FROM offered
ANTI JOIN (FROM exceptions WHERE kind = '2') USING (feed_id, service_id, service_date)
WHERE service_id IS NOT NULL AND service_date IS NOT NULL
