SELECT h.*, b.record_id AS bib_record_id
FROM hold_request h JOIN bib_record b USING (record_id)
UNION
SELECT h.*, c.bib_record_id
FROM hold_request h JOIN {{copies}} c ON c.item_record_id = h.record_id
