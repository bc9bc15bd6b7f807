WITH located AS (
    SELECT load_id, CASE WHEN starts_with(uri, 'gs://') THEN string_split(uri[6:], '/') END AS parts,
           IF(len(parts) > 1, parts[-1], '') AS base_name,
           CASE WHEN parts IS NULL THEN NULL
                WHEN starts_with(base_name, 'trips_') THEN 'trips'
                WHEN starts_with(base_name, 'feed_stops') THEN 'stops'
                WHEN starts_with(base_name, 'feed_routes') THEN 'routes'
                ELSE 'misc' END AS table_name,
           coalesce(dataset, 'transport') || '.' || table_name AS target
    FROM load_log
)
SELECT load_id, parts[1] AS bucket,
       CASE WHEN parts IS NOT NULL THEN coalesce(array_to_string(parts[2:], '/'), '') END AS object_key,
       IF(len(string_split(target, '.')) = 2, 'main.' || target, target) AS table_id,
       CASE WHEN table_name = 'misc' THEN 'truncate' WHEN table_name <> 'misc' THEN 'append' END AS write_mode,
       [
           folder[strpos(folder, '=') + 1:] FOR folder IN parts[2:-2]
           IF starts_with(folder, 'yyyymm=') OR starts_with(folder, 'gtfs_snapshot_date=')
       ][-1] AS partition_value
FROM located
