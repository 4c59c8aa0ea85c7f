WITH loans AS (
    SELECT bib_record_id, item_record_id,
           greatest(checkout_gmt, TIMESTAMPTZ '2014-01-01 00:00:00+00') AS lent,
           least(returned_gmt, TIMESTAMPTZ '2014-07-01 00:00:00+00') AS back
    FROM (SELECT * FROM loan_history UNION ALL BY NAME SELECT * FROM checkout)
    JOIN {{copies}} USING (item_record_id)
    WHERE checkout_gmt IS NOT NULL
),
peaks AS (
    SELECT bib_record_id, max(n_out) AS peak
    FROM (
        SELECT bib_record_id, count(DISTINCT item_record_id) AS n_out
        FROM (SELECT DISTINCT bib_record_id, lent AS instant FROM loans)
        JOIN loans USING (bib_record_id)
        WHERE lent <= instant AND instant < back
        GROUP BY bib_record_id, instant
    )
    GROUP BY bib_record_id
)
SELECT bib_record_id, best_title AS title,
       count(*) AS usable_copies,
       coalesce(peak, 0) AS peak_out,
       usable_copies - greatest(peak_out, 1) AS surplus
FROM {{copies}}
JOIN bib_record ON record_id = bib_record_id
LEFT JOIN bib_record_property USING (bib_record_id)
LEFT JOIN peaks USING (bib_record_id)
WHERE cataloging_date_gmt < TIMESTAMPTZ '2014-01-01 00:00:00+00'
  AND coalesce(item_status_code, '') NOT IN ('m', 'w')
GROUP BY bib_record_id, best_title, peak
HAVING surplus > 0
