SELECT DISTINCT bib_num, placed_gmt, email, title
FROM {{hold_confirmations}}
WHERE recorded_gmt <= placed_gmt + INTERVAL 48 HOURS
