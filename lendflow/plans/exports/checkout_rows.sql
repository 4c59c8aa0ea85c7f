WITH attributes AS {{attributes}}, labels AS {{record_labels}}
SELECT patron.label AS patron_record_num,
       strftime(timezone('UTC', loan.checkout_gmt), '%m-%d-%Y %I:%M') AS checkout_date,
       item.location_code AS item_location,
       title.material_code AS material_type,
       item.checkout_statistic_group_code_num AS item_checkout_location,
       copy.label AS item_record_num,
       title.call_number,
       control.value AS oclc_number,
       title.label AS bib_record_number,
       coalesce(coded.value, whole.value) AS lccn,
       title.language_code AS language,
       timezone('UTC', loan.checkout_gmt)::DATE AS export_day,
       timezone('UTC', loan.recorded_gmt)::DATE > export_day AS late
FROM checkout loan
JOIN labels patron ON patron.id = loan.patron_record_id AND patron.kind = 'p'
JOIN labels copy ON copy.id = loan.item_record_id AND copy.kind = 'i'
JOIN item_record item ON item.id = loan.item_record_id
JOIN bib_record_item_record_link USING (item_record_id)
JOIN {{shelved_titles}} title USING (bib_record_id)
LEFT JOIN attributes control ON control.owner = bib_record_id AND control.attribute = '001'
LEFT JOIN attributes coded ON coded.owner = bib_record_id AND coded.attribute = '010$a'
LEFT JOIN attributes whole ON whole.owner = bib_record_id AND whole.attribute = '010'
