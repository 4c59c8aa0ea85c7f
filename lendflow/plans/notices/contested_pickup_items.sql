SELECT i.id AS item_record_id,
       count(DISTINCT h.patron_record_id) AS n_patrons,
       first(h.id ORDER BY h.placed_gmt NULLS LAST, h.id) AS first_hold_id,
       first(h.patron_record_id ORDER BY h.placed_gmt NULLS LAST, h.id) AS first_patron_id
FROM item_record i JOIN hold_request h ON h.record_id = i.id
WHERE i.item_status_code = '!' AND h.patron_record_id IS NOT NULL
GROUP BY i.id
HAVING n_patrons > 1
