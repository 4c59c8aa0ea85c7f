WITH exported AS {{checkout_rows}},
days AS (
    SELECT day,
           (SELECT count(*) FROM checkout
            WHERE timezone('UTC', checkout_gmt)::DATE = day
              AND timezone('UTC', recorded_gmt)::DATE > day) AS late_loans
    FROM (SELECT DATE '2014-06-01' + n::INT AS day FROM range(30) t(n))
)
SELECT day AS export_day,
       count(e.export_day) FILTER (NOT e.late) AS first_rows,
       late_loans,
       late_loans > 0 AS rewritten,
       count(e.export_day) AS final_rows
FROM days LEFT JOIN exported e ON e.export_day = day
GROUP BY day, late_loans
