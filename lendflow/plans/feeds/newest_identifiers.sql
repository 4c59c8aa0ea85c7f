SELECT r.list_kind, r.category,
       row_number() OVER (PARTITION BY r.category ORDER BY n.number DESC NULLS FIRST)::INT
           AS position,
       n.number AS bib_num,
       max(s.content) AS identifier
FROM {{classify_titles}} m
JOIN category_rule r USING (category)
JOIN {{recently_published_bibs}} USING (bib_record_id)
JOIN {{linked_bibs}} USING (bib_record_id)
JOIN subfield s ON s.record_id = m.bib_record_id
LEFT JOIN {{record_labels}} n ON n.id = m.bib_record_id AND n.kind = 'b'
WHERE (r.list_kind = 'isbn' AND s.marc_tag = '020')
   OR (r.list_kind = 'upc' AND s.marc_tag = '024' AND s.tag = 'a')
GROUP BY r.list_kind, r.category, n.number
QUALIFY position <= 20
