SELECT DATE '2014-06-30' AS as_of, patron_record_id, wait_time
FROM {{holders}}
WHERE n_holds >= 15
