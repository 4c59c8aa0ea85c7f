SELECT DATE '2014-06-30' AS as_of, count(*) AS patrons, avg(wait_time) AS avg_wait_days
FROM {{hold_limit_patrons}}
