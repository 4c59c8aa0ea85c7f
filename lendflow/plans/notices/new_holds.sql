SELECT DISTINCT bib_num, placed_gmt, email, title
FROM {{hold_confirmations}}
WHERE placed_gmt > TIMESTAMPTZ '2014-06-28 00:00:00+00'
