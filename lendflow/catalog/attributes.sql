-- Both long tables under one naming: '245$a' is a subfield and '092' a whole field.
SELECT record_id AS owner, marc_tag || '$' || tag AS attribute, content AS value FROM subfield
UNION ALL
SELECT record_id, marc_tag, field_content FROM varfield
UNION ALL
SELECT record_id, 'barcode', field_content FROM varfield WHERE varfield_type_code = 'b'
UNION ALL
SELECT record_id, 'brief title', field_content FROM varfield
WHERE varfield_type_code = 't' AND marc_tag IS NULL
UNION ALL
SELECT record_id, if(field_type_code = 'z', 'email', 'telephone'), content FROM subfield
WHERE record_type_code = 'p' AND field_type_code IN ('z', 't')
