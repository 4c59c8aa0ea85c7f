SELECT patron_record_id,
       count(*) AS n_holds,
       (DATE '2014-06-30' - timezone('UTC', max(placed_gmt))::DATE)::INT AS wait_time
FROM hold_request JOIN {{individual_patrons}} USING (patron_record_id)
WHERE is_ill = false
GROUP BY patron_record_id
