SELECT item_record_id, min(bib_record_id) AS bib_record_id
FROM bib_record_item_record_link
WHERE bibs_display_order = 0 AND bib_record_id IN (SELECT record_id FROM bib_record)
GROUP BY item_record_id
