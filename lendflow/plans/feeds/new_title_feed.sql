WITH chosen AS (
    SELECT category, bib_record_id
    FROM {{classify_titles}}
    JOIN category_rule USING (category)
    JOIN {{aged_bibs}} USING (bib_record_id)
    JOIN {{recently_published_bibs}} USING (bib_record_id)
    WHERE age_days < feed_days
    UNION
    SELECT category, bib_record_id FROM {{exempt_titles}}
),
entries AS (
    SELECT category, n.number AS bib_num, best_title AS title, best_author AS author,
           max(isbn) AS isbn, max(upc) AS upc, note.value AS summary, cataloging_date_gmt
    FROM chosen
    JOIN {{aged_bibs}} USING (bib_record_id)
    LEFT JOIN bib_record_property USING (bib_record_id)
    LEFT JOIN (FROM {{greatest_identifiers}} JOIN {{linked_bibs}} USING (bib_record_id))
        USING (bib_record_id)
    LEFT JOIN {{record_labels}} n ON n.id = bib_record_id AND n.kind = 'b'
    LEFT JOIN {{attributes}} note ON note.owner = bib_record_id AND note.attribute = '520$a'
    GROUP BY ALL
)
SELECT category,
       row_number() OVER (
           PARTITION BY category
           ORDER BY cataloging_date_gmt DESC NULLS FIRST, bib_num DESC NULLS FIRST,
                    summary NULLS FIRST, title NULLS FIRST, author NULLS FIRST
       )::INT AS position,
       * EXCLUDE (category)
FROM entries
