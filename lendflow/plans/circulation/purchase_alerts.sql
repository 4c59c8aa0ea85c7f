WITH demand AS (
    SELECT bib_record_id, count(DISTINCT patron_record_id) AS waiting_patrons
    FROM {{title_holds}}
    WHERE status = '0' AND is_ill = false
    GROUP BY bib_record_id
),
usable AS (SELECT * FROM {{copies}} WHERE (item_status_code IN ('m', 'w')) IS NOT TRUE)
SELECT bib_record_id, best_title AS title, waiting_patrons,
       count(u.item_record_id) AS usable_copies,
       count(c.item_record_id) AS on_loan,
       (waiting_patrons + 1) // 2 - usable_copies AS copies_to_buy
FROM demand
LEFT JOIN bib_record_property USING (bib_record_id)
LEFT JOIN usable u USING (bib_record_id)
LEFT JOIN checkout c ON c.item_record_id = u.item_record_id
GROUP BY bib_record_id, best_title, waiting_patrons
HAVING waiting_patrons > 2 * usable_copies
