-- The archive that each source and month is loaded from, and the number of candidates for it.
SELECT source_id, left(file_name, 6) AS yyyymm, IF(file_name LIKE '%legacy%', 'legacy', 'primary') AS status,
       archive_id, file_name, landed_at, count(*) OVER (PARTITION BY source_id, yyyymm) AS candidates
FROM trip_archives
WHERE regexp_full_match(file_name, '\d{4}(0[1-9]|1[0-2])-(bikeshare|legacy)-tripdata\.zip')
QUALIFY row_number() OVER (PARTITION BY source_id, yyyymm ORDER BY status DESC, landed_at DESC, archive_id DESC) = 1
