SELECT id AS item_record_id, label, updated_gmt, item_status_code
FROM item_record JOIN {{record_labels}} USING (id)
WHERE kind = 'i'
