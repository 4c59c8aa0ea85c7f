SELECT patron_record_id,
       count(*) AS n_loans,
       max(days_overdue) AS max_days_overdue,
       round(owed_amt, 2)::DECIMAL(30, 2) AS money_owed
FROM {{dated_loans}}
JOIN patron_record ON id = patron_record_id
ANTI JOIN (
    SELECT patron_record_id FROM {{usable_contacts}} JOIN patron_record ON id = patron_record_id
    QUALIFY count(*) OVER (PARTITION BY contact) <= 10
) USING (patron_record_id)
WHERE days_overdue IN (-2, 7, 14, 21, 28, 35, 42, 49)
GROUP BY patron_record_id, owed_amt
