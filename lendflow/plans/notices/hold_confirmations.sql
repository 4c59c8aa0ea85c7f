SELECT resolved.bib_num, request.placed_gmt, address.value AS email, t.title, request.recorded_gmt,
       trim(t.title, ' :/.') || ': https://catalog.example/record/b' || resolved.bib_num AS line
FROM {{resolve_hold_titles}} resolved
JOIN hold_request request ON request.id = resolved.hold_id
JOIN {{attributes}} address
    ON address.owner = request.patron_record_id AND address.attribute = 'email'
LEFT JOIN {{notice_titles}} t USING (bib_record_id)
WHERE request.is_ill = false
