SELECT DISTINCT category, bib_record_id
FROM category_rule
JOIN {{copies}} ON location_code LIKE regexp_replace(exempt_like, '[_!]', '!\0', 'g') ESCAPE '!'
WHERE feed_days IS NOT NULL
