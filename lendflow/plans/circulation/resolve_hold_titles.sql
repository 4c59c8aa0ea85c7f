SELECT h.id AS hold_id,
       bib.id AS bib_record_id,
       if(target.kind = 'b', 'bib', 'item') AS hold_level,
       l.item_record_id,
       bib.number AS bib_num,
       p.best_title AS title
FROM hold_request h
JOIN {{record_labels}} target ON target.id = h.record_id
LEFT JOIN (SELECT *, 'i' AS kind FROM bib_record_item_record_link WHERE bibs_display_order = 0) l
       ON l.item_record_id = target.id AND l.kind = target.kind
JOIN {{record_labels}} bib ON bib.id = coalesce(l.bib_record_id, target.id) AND bib.kind = 'b'
LEFT JOIN bib_record_property p ON p.bib_record_id = bib.id
