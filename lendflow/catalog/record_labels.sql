SELECT id, record_type_code AS kind, record_num AS number, record_last_updated_gmt AS updated_gmt,
       concat(record_type_code, record_num, 'a') AS label
FROM record_metadata
