WITH wants AS (
    SELECT *, count(*) OVER (PARTITION BY bib_record_id) AS n_patrons
    FROM {{patron_interests}} JOIN {{individual_patrons}} USING (patron_record_id)
)
SELECT a.bib_record_id,
       row_number() OVER (PARTITION BY a.bib_record_id ORDER BY count(*) DESC, b.bib_record_id)::INT
           AS position,
       b.bib_record_id AS other_bib_id,
       count(*) AS shared_patrons,
       count(*) / sqrt(a.n_patrons * b.n_patrons) AS similarity
FROM wants a JOIN wants b USING (patron_record_id)
WHERE a.bib_record_id <> b.bib_record_id
GROUP BY a.bib_record_id, b.bib_record_id, a.n_patrons, b.n_patrons
HAVING count(*) >= 2
QUALIFY position <= 5
