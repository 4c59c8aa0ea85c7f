SELECT *, item_holds > 0 OR bib_holds > 0 AS wanted
FROM (
    SELECT c.item_record_id, c.patron_record_id,
           (SELECT count(*) FROM hold_request h
            WHERE h.record_id = c.item_record_id AND h.status = '0') AS item_holds,
           (SELECT count(*) FROM hold_request h
            JOIN bib_record_item_record_link l ON l.bib_record_id = h.record_id
            WHERE l.item_record_id = c.item_record_id) AS bib_holds
    FROM checkout c
)
