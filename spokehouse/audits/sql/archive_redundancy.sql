SELECT archive_id, source_id,
       nullif(regexp_extract(file_name, '^(\d{4}(0[1-9]|1[0-2]))-(bikeshare|legacy)-tripdata\.zip$', 1), '') AS yyyymm,
       octet_length(file_bytes) AS size_bytes, sha256(file_bytes) AS sha256,
       CASE WHEN yyyymm IS NULL THEN 'stray'
            WHEN archive_id IN (SELECT archive_id FROM chosen_archives) THEN 'chosen'
            ELSE 'superseded' END AS role,
       nullif(first_value(archive_id) OVER (PARTITION BY file_bytes ORDER BY landed_at, archive_id), archive_id)
           AS copy_of
FROM trip_archives
