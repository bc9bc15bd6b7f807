SELECT normal_name, count(DISTINCT unbound.file_id) AS files,
       min(trip_files.yyyymm) AS first_yyyymm, max(trip_files.yyyymm) AS last_yyyymm,
       count(cells[position]) AS filled_values, count(DISTINCT cells[position]) AS distinct_values,
       max(length(cells[position]))::int AS max_length
FROM (SELECT * FROM header_normalize ANTI JOIN header_binding USING (file_id, position)) AS unbound
JOIN trip_files USING (file_id)
LEFT JOIN file_records ON file_records.file_id = unbound.file_id AND reason IS NULL
GROUP BY normal_name
