SELECT id AS patron_record_id, label, owed_amt
FROM patron_record JOIN {{record_labels}} USING (id)
WHERE kind = 'p'
