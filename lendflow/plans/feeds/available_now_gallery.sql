WITH back AS (
    SELECT bib_record_id, max(n.updated_gmt) AS shelved_gmt
    FROM {{copies}} c
    JOIN {{record_labels}} n ON n.id = c.item_record_id AND n.kind = 'i'
    ANTI JOIN checkout USING (item_record_id)
    WHERE c.item_status_code = '-' AND n.updated_gmt >= TIMESTAMPTZ '2014-06-24 00:00:00+00'
    GROUP BY bib_record_id
)
SELECT category,
       row_number() OVER (PARTITION BY category ORDER BY shelved_gmt DESC, bib_record_id DESC)::INT
           AS position,
       bib_record_id, best_title AS title, medium_url AS img_link, shelved_gmt
FROM {{classify_titles}}
JOIN category_rule USING (category)
JOIN back USING (bib_record_id)
JOIN {{resolve_covers}} USING (bib_record_id)
LEFT JOIN bib_record_property USING (bib_record_id)
WHERE feed_days IS NOT NULL AND medium_url IS NOT NULL
QUALIFY position <= 20
