WITH barcodes AS (
    SELECT bib_record_id, count(*) AS n_barcodes
    FROM {{copies}} JOIN {{attributes}} ON owner = item_record_id
    WHERE attribute = 'barcode' AND length(value) >= 10
    GROUP BY bib_record_id
)
SELECT bib_record_id, n_barcodes,
       count(*) // n_barcodes AS rows_per_barcode,
       count(*) - n_barcodes AS extra_rows
FROM {{collection_rows}} JOIN barcodes USING (bib_record_id)
GROUP BY bib_record_id, n_barcodes
HAVING extra_rows > 0
