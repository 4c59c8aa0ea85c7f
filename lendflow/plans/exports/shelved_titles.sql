-- Each bib with its description, once per combination of its two kinds of call number.
SELECT b.record_id AS bib_record_id, b.language_code, p.best_title, p.material_code, n.label,
       coalesce(coded.value, whole.value) AS call_number
FROM bib_record b
LEFT JOIN bib_record_property p ON p.bib_record_id = b.record_id
LEFT JOIN {{record_labels}} n ON n.id = b.record_id AND n.kind = 'b'
LEFT JOIN {{attributes}} coded ON coded.owner = b.record_id AND coded.attribute = '092$a'
LEFT JOIN {{attributes}} whole ON whole.owner = b.record_id AND whole.attribute = '092'
