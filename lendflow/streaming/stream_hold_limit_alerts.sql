SELECT patron_record_id, id AS hold_id, recorded_gmt AS reached_gmt,
       min(recorded_gmt) OVER (PARTITION BY patron_record_id) AS first_gmt
FROM hold_request JOIN {{individual_patrons}} USING (patron_record_id)
WHERE is_ill = false
QUALIFY row_number() OVER (PARTITION BY patron_record_id ORDER BY recorded_gmt, id) = 15
