SELECT record_type_code, field_type_code, marc_tag, tag,
       count(*) AS n_rows,
       count(DISTINCT record_id) AS n_records,
       count(DISTINCT record_id) FILTER (on_record > 1) AS repeating_records,
       max(on_record) AS max_per_record,
       count(*) FILTER (coalesce(trim(content, ' '), '') = '') AS n_blank,
       count(DISTINCT content) AS n_values,
       max(length(content))::INT AS max_length
FROM (
    SELECT *,
           count(*) OVER (PARTITION BY record_type_code, field_type_code, marc_tag, tag, record_id)
               AS on_record
    FROM subfield
)
GROUP BY record_type_code, field_type_code, marc_tag, tag
