WITH targets AS (
    SELECT record_id, record_id AS bib_record_id FROM bib_record
    UNION
    SELECT item_record_id, bib_record_id
    FROM bib_record_item_record_link
    WHERE bibs_display_order = 0
      AND item_record_id IN (SELECT id FROM item_record)
      AND bib_record_id IN (SELECT record_id FROM bib_record)
)
SELECT bib_record_id, waiting.id AS hold_id, waiting.patron_record_id, waiting.placed_gmt,
       count(*) AS times_passed,
       min(filled.ready_gmt) AS first_passed_gmt,
       max(filled.ready_gmt) AS last_passed_gmt
FROM (FROM hold_request JOIN targets USING (record_id)) waiting
JOIN (FROM hold_history JOIN targets USING (record_id)) filled USING (bib_record_id)
WHERE waiting.status = '0' AND NOT waiting.is_ill AND NOT filled.is_ill
  AND filled.ready_gmt IS NOT NULL AND filled.placed_gmt > waiting.placed_gmt
  AND waiting.record_id IN (bib_record_id, filled.item_record_id)
GROUP BY ALL
