WITH attributes AS {{attributes}}
SELECT copy.bib_record_id,
       copy.item_record_id,
       sticker.value AS barcode,
       coalesce(book.value, disc.value) AS isbn_field,
       work.call_number,
       work.label AS bib_num,
       work.best_title AS title
FROM {{copies}} copy
JOIN {{shelved_titles}} work USING (bib_record_id)
JOIN attributes sticker ON sticker.owner = copy.item_record_id AND sticker.attribute = 'barcode'
LEFT JOIN attributes book ON book.owner = bib_record_id AND book.attribute = '020$a'
LEFT JOIN attributes disc ON disc.owner = bib_record_id AND disc.attribute = '024$a'
WHERE length(barcode) >= 10 AND isbn_field IS NOT NULL
