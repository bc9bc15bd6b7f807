WITH RECURSIVE origins AS (
    SELECT feed_id, stop_id AS origin_stop_id FROM route_stops GROUP BY feed_id, stop_id
    QUALIFY row_number() OVER (PARTITION BY feed_id ORDER BY count(*) DESC, stop_id) = 1
),
reached AS (
    SELECT feed_id, origin_stop_id AS stop_id, 0 AS rides FROM origins
    UNION
    -- No shortest way takes a route twice.
    SELECT feed_id, alighting.stop_id, rides + 1
    FROM reached
    JOIN route_stops AS boarding USING (feed_id, stop_id)
    JOIN route_stops AS alighting USING (feed_id, route_id)
    JOIN (SELECT feed_id, count(DISTINCT route_id) AS routes FROM route_stops GROUP BY feed_id) USING (feed_id)
    WHERE rides < routes
)
SELECT feed_id, stop_id, origin_stop_id, min(rides) AS rides
FROM route_stops
JOIN origins USING (feed_id)
LEFT JOIN reached USING (feed_id, stop_id)
GROUP BY ALL
