SELECT grouping(i.location_code, b.bcode2, b.language_code)::INT AS rolled_up,
       i.location_code, b.bcode2, b.language_code,
       count(*) AS total_items,
       count(c.item_record_id) AS checked_out,
       100 * count(c.item_record_id) / count(*) AS pct_out
FROM item_record i
LEFT JOIN checkout c ON c.item_record_id = i.id
LEFT JOIN {{main_bibs}} m ON m.item_record_id = i.id
LEFT JOIN bib_record b ON b.record_id = m.bib_record_id
GROUP BY CUBE (i.location_code, b.bcode2, b.language_code)
HAVING count(*) > 0
