WITH barcodes AS (SELECT * FROM {{attributes}} WHERE attribute = 'barcode' AND value IS NOT NULL)
SELECT id AS item_record_id, location_code,
       CASE
           WHEN id NOT IN (SELECT l.item_record_id FROM bib_record_item_record_link l
                           WHERE l.bibs_display_order = 0) THEN 'no_primary_link'
           WHEN id NOT IN (SELECT c.item_record_id FROM {{copies}} c) THEN 'unknown_bib'
           WHEN id NOT IN (SELECT owner FROM barcodes) THEN 'no_barcode'
           WHEN id NOT IN (SELECT owner FROM barcodes WHERE length(value) >= 10)
               THEN 'short_barcode'
           ELSE 'no_identifier'
       END AS reason
FROM item_record
WHERE id NOT IN (SELECT r.item_record_id FROM {{collection_rows}} r)
