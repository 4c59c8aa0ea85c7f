SELECT rtrim(t.title, '/') AS title,
       strftime(timezone('UTC', copy.updated_gmt), '%m-%d-%Y') AS last_update,
       copy.label AS item_no,
       patron.label AS patron_no,
       request.pickup_location_code AS pickup_location
FROM hold_request request
JOIN {{numbered_patrons}} patron USING (patron_record_id)
JOIN {{numbered_items}} copy ON copy.item_record_id = request.record_id
JOIN bib_record_item_record_link link USING (item_record_id)
LEFT JOIN {{notice_titles}} t USING (bib_record_id)
WHERE copy.item_status_code = '!' AND link.bibs_display_order = 0
