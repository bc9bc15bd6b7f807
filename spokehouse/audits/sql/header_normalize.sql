SELECT file_id, position::int AS position, raw_name, normal_name,
       position > min(position) OVER (PARTITION BY file_id, normal_name) AS is_repeat
FROM (
    SELECT file_id, generate_subscripts(names, 1) AS position,
           unnest(raw_names) AS raw_name, unnest(names) AS normal_name
    FROM file_headers
)
