-- The stops of each feed's latest snapshot.
SELECT * FROM snapshot_stops
WHERE gtfs_snapshot_date = (SELECT max(gtfs_snapshot_date) FROM stop_history WHERE feed_id = snapshot_stops.feed_id)
