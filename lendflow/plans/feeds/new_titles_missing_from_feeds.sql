WITH matched AS (
    SELECT bib_record_id, feed_days
    FROM {{classify_titles}} JOIN category_rule USING (category)
    WHERE feed_days IS NOT NULL
),
judged AS (
    SELECT b.bib_record_id, b.age_days,
           (SELECT count(*) FROM {{copies}} c WHERE c.bib_record_id = b.bib_record_id) AS n_copies,
           CASE
               WHEN b.bib_record_id NOT IN (SELECT bib_record_id FROM matched) THEN 'no_category'
               WHEN b.bib_record_id NOT IN (
                   SELECT owner FROM {{attributes}}
                   WHERE attribute IN ('260$c', '264$c') AND value IS NOT NULL) THEN 'no_date_text'
               WHEN b.bib_record_id NOT IN {{recently_published_bibs}} THEN 'other_year'
               WHEN NOT EXISTS (
                   FROM matched m
                   WHERE m.bib_record_id = b.bib_record_id AND b.age_days < m.feed_days
               ) THEN 'too_old'
           END AS reason
    FROM {{aged_bibs}} b
    WHERE b.age_days < 30 AND b.bib_record_id NOT IN (SELECT bib_record_id FROM {{exempt_titles}})
)
SELECT * FROM judged WHERE reason IS NOT NULL
