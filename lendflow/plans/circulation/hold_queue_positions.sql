SELECT bib_record_id, id AS hold_id, patron_record_id,
       row_number() OVER (PARTITION BY bib_record_id ORDER BY placed_gmt NULLS LAST, id)
           AS position,
       count(*) OVER (PARTITION BY bib_record_id) AS queue_length,
       (DATE '2014-06-30' - timezone('UTC', placed_gmt)::DATE)::INT AS days_waiting
FROM {{title_holds}}
WHERE status = '0' AND is_ill = false
