SELECT * FROM (
    SELECT loan.item_record_id, loan.patron_record_id, loan.days_overdue,
           CASE
               WHEN patron.label IS NULL THEN 'unknown_patron'
               WHEN copy.label IS NULL THEN 'unknown_item'
               WHEN loan.item_record_id NOT IN (
                   SELECT owner FROM {{attributes}} WHERE attribute = 'barcode') THEN 'no_barcode'
               WHEN loan.item_record_id NOT IN (
                   SELECT l.item_record_id FROM bib_record_item_record_link l) THEN 'no_bib_link'
           END AS reason
    FROM {{dated_loans}} loan
    LEFT JOIN {{numbered_patrons}} patron USING (patron_record_id)
    LEFT JOIN {{numbered_items}} copy USING (item_record_id)
)
WHERE days_overdue IN (-2, 7, 14, 21, 28, 35, 42, 49) AND reason IS NOT NULL
