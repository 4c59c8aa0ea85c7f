SELECT patron_record_id, bib_record_id FROM {{title_holds}} WHERE patron_record_id IS NOT NULL
UNION
SELECT patron_record_id, bib_record_id
FROM checkout JOIN {{copies}} USING (item_record_id)
WHERE patron_record_id IS NOT NULL
