SELECT category,
       row_number() OVER (
           PARTITION BY category ORDER BY cataloging_date_gmt DESC, bib_record_id DESC
       )::INT AS position,
       bib_record_id, best_title AS title, cataloging_date_gmt
FROM {{classify_titles}}
JOIN {{aged_bibs}} USING (bib_record_id)
JOIN {{recently_published_bibs}} USING (bib_record_id)
LEFT JOIN bib_record_property USING (bib_record_id)
WHERE cataloging_date_gmt IS NOT NULL
QUALIFY position <= 20
