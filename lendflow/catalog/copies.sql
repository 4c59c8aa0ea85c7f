SELECT l.bib_record_id, i.id AS item_record_id, i.location_code, i.item_status_code
FROM bib_record_item_record_link l
JOIN item_record i ON i.id = l.item_record_id
JOIN bib_record b ON b.record_id = l.bib_record_id
WHERE l.bibs_display_order = 0
