SELECT h.id AS hold_id, item_record_id, c.patron_record_id, l.bib_record_id,
       placed_gmt, checkout_gmt
FROM checkout c
JOIN bib_record_item_record_link l USING (item_record_id)
JOIN hold_request h ON h.patron_record_id = c.patron_record_id AND h.record_id = l.bib_record_id
WHERE l.bibs_display_order = 0
  AND h.recorded_gmt <= placed_gmt + INTERVAL 48 HOURS
  AND c.recorded_gmt <= checkout_gmt + INTERVAL 48 HOURS
  AND checkout_gmt BETWEEN placed_gmt AND placed_gmt + INTERVAL 720 HOURS
