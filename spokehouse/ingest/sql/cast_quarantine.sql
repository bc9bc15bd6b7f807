SELECT file_id, record_no, field, raw_value, source_id, yyyymm FROM record_values WHERE is_invalid
