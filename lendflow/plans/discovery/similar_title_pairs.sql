-- Counts the shared words of every pair that has any. A capital sigma that ends a word becomes a
-- final sigma, as in Unicode's full lower-casing, which DuckDB does not apply by itself.
WITH found AS (
    SELECT bib_record_id,
           unnest(regexp_extract_all(concat_ws(' ', best_title, best_author), '[\pL\pM\pN]+'))
               AS raw
    FROM bib_record_property
),
words AS (
    SELECT *, count(*) OVER (PARTITION BY bib_record_id) AS n_words
    FROM (
        SELECT DISTINCT bib_record_id, lower(regexp_replace(raw, '(\pL)Σ$', '\1ς')) AS word
        FROM found
    )
    QUALIFY n_words >= 4
)
SELECT a.bib_record_id, b.bib_record_id AS other_bib_id,
       count(*) / (a.n_words + b.n_words - count(*)) AS similarity
FROM words a JOIN words b USING (word)
WHERE a.bib_record_id < b.bib_record_id
GROUP BY a.bib_record_id, b.bib_record_id, a.n_words, b.n_words
HAVING similarity >= 0.8
