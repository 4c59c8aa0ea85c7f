WITH queue AS (
    SELECT id AS hold_id, record_id AS bib_record_id, pickup_location_code,
           row_number() OVER (PARTITION BY record_id ORDER BY placed_gmt NULLS LAST, id) AS turn
    FROM hold_request
    WHERE status = '0' AND is_ill = false
),
shelf AS (
    SELECT m.bib_record_id, m.item_record_id, i.location_code,
           row_number() OVER (PARTITION BY m.bib_record_id ORDER BY i.id) AS turn
    FROM item_record i
    JOIN {{main_bibs}} m ON m.item_record_id = i.id
    WHERE i.item_status_code = '-'
      AND NOT EXISTS (FROM checkout c WHERE c.item_record_id = i.id)
      AND NOT EXISTS (FROM hold_request h WHERE h.record_id = i.id)
)
SELECT hold_id, bib_record_id, item_record_id, location_code, pickup_location_code
FROM queue JOIN shelf USING (bib_record_id, turn)
