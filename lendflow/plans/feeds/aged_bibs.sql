SELECT record_id AS bib_record_id, cataloging_date_gmt,
       (DATE '2014-06-30' - timezone('UTC', cataloging_date_gmt)::DATE)::INT AS age_days
FROM bib_record
