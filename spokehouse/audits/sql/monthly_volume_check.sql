WITH counted AS (
    SELECT source_id, yyyymm, count(*) AS trips,
           IF(regexp_full_match(yyyymm, '(19|20)\d\d(0[1-9]|1[0-2])'), yyyymm[:4]::int * 12 + yyyymm[5:]::int - 1, NULL)
               AS month_no
    FROM current_trips
    GROUP BY source_id, yyyymm
),
spine AS (SELECT source_id, unnest(range(min(month_no), max(month_no))) AS month_no FROM counted GROUP BY source_id),
months AS (
    SELECT *, median(nullif(trips, 0)) OVER (PARTITION BY source_id) AS typical
    FROM (FROM counted UNION ALL
          SELECT source_id, (month_no // 12 * 100 + month_no % 12 + 1)::varchar, 0, month_no
          FROM spine ANTI JOIN counted USING (source_id, month_no))
),
compared AS (
    SELECT *,
           (SELECT count(*) FROM counted o WHERE o.yyyymm = m.yyyymm AND o.source_id <> m.source_id) AS peers,
           (SELECT avg(o.trips / o.typical) FROM months o
            WHERE o.yyyymm = m.yyyymm AND o.source_id <> m.source_id AND o.trips > 0) AS season,
           (SELECT coalesce(median(o.trips), m.typical) FROM counted o
            WHERE o.source_id = m.source_id AND abs(o.month_no - m.month_no) IN (1, 2, 12)) AS own
    FROM months m
)
SELECT source_id, yyyymm, trips, coalesce(typical * season, own) AS expected,
       CASE WHEN trips = 0 THEN 'missing'
            WHEN trips * 1.7::double < expected AND (peers >= 3 OR trips * sqrt(1.7) < own) THEN 'low'
            WHEN trips > expected * 1.7 AND (peers >= 3 OR trips > own * sqrt(1.7)) THEN 'high'
            ELSE 'usual' END AS finding
FROM compared
