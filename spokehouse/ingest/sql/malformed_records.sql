SELECT file_id, record_no, reason, len(cells)::int AS field_count, len(names)::int AS expected_count, record_text
FROM file_records
WHERE reason IS NOT NULL
