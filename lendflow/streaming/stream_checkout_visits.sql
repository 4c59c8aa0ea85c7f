WITH loans AS (
    SELECT *, checkout_gmt > lag(checkout_gmt) OVER in_order + INTERVAL 30 MINUTES AS after_pause
    FROM checkout
    WHERE patron_record_id IS NOT NULL AND recorded_gmt <= checkout_gmt + INTERVAL 48 HOURS
    WINDOW in_order AS (PARTITION BY patron_record_id ORDER BY checkout_gmt)
),
numbered AS (
    SELECT *,
           count(*) FILTER (after_pause) OVER (PARTITION BY patron_record_id ORDER BY checkout_gmt)
               AS visit
    FROM loans
)
SELECT patron_record_id, min(checkout_gmt) AS first_gmt, max(checkout_gmt) AS last_gmt,
       count(*) AS n_loans, min(due_gmt) AS first_due_gmt
FROM numbered
GROUP BY patron_record_id, visit
