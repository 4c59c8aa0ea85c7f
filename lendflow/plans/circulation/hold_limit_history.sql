WITH days AS (SELECT DATE '2014-05-31' + n::INT AS as_of FROM range(31) t(n)),
bound AS (
    SELECT d.as_of, h.patron_record_id, d.as_of - timezone('UTC', max(h.placed_gmt))::DATE AS wait
    FROM hold_request h
    JOIN {{individual_patrons}} USING (patron_record_id)
    JOIN days d ON timezone('UTC', h.placed_gmt)::DATE <= d.as_of
    WHERE h.is_ill = false
    GROUP BY d.as_of, h.patron_record_id
    HAVING count(*) >= 15
)
SELECT d.as_of,
       count(today.patron_record_id) AS patrons,
       avg(today.wait) AS avg_wait_days,
       count(today.patron_record_id) - count(eve.patron_record_id) AS new_patrons
FROM days d
LEFT JOIN bound today ON today.as_of = d.as_of
LEFT JOIN bound eve ON eve.as_of = d.as_of - 1 AND eve.patron_record_id = today.patron_record_id
WHERE d.as_of >= DATE '2014-06-01'
GROUP BY d.as_of
