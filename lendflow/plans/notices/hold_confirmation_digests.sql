SELECT email,
       count(*) AS n_holds,
       'Example Library Hold Confirmations' AS subject,
       'Example Library has received your hold request.' || repeat(chr(10), 2)
           || string_agg(chr(9) || line || chr(10), '' ORDER BY placed_gmt, bib_num, title) AS body
FROM (SELECT DISTINCT * EXCLUDE (recorded_gmt) FROM {{hold_confirmations}})
WHERE placed_gmt > TIMESTAMPTZ '2014-06-28 00:00:00+00' AND email IS NOT NULL AND title IS NOT NULL
GROUP BY email
