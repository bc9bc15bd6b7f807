SELECT file_id,
       (SELECT count(*) FROM trip_records WHERE file_id = files.file_id) AS deliveries,
       (SELECT count(*) FROM file_records WHERE file_id = files.file_id) AS records,
       (SELECT count(reason) FROM file_records WHERE file_id = files.file_id) AS malformed,
       (SELECT count(*) FROM record_trips WHERE file_id = files.file_id AND outcome = 'invalid') AS invalid,
       (SELECT count(*) FROM record_trips WHERE file_id = files.file_id AND outcome = 'too_old') AS too_old,
       (SELECT count(*) FROM record_trips WHERE file_id = files.file_id AND outcome = 'loaded') AS loaded
FROM (SELECT file_id FROM trip_files UNION SELECT file_id FROM trip_records) AS files
