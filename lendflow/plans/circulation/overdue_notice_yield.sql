WITH notices AS (
    SELECT *, due_gmt::DATE + if(week = 0, -2, 7 * week) AS notice_day
    FROM (SELECT DISTINCT * FROM loan_history UNION ALL BY NAME SELECT * FROM checkout),
         (SELECT range::INT AS week FROM range(8))
)
SELECT week, ptype_code,
       count(*) AS n_notices,
       count(DISTINCT patron_record_id) AS n_patrons,
       count(*) FILTER (returned_gmt::DATE <= notice_day + 6) AS n_returned,
       n_returned / n_notices AS return_rate
FROM notices LEFT JOIN patron_record p ON p.id = patron_record_id
WHERE notice_day BETWEEN DATE '2014-01-01' AND DATE '2014-06-24'
  AND (returned_gmt IS NULL OR returned_gmt::DATE >= notice_day)
GROUP BY week, ptype_code
