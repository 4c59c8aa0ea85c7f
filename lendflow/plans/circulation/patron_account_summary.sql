SELECT p.id AS patron_record_id, l.*, h.*,
       round(p.owed_amt, 2)::DECIMAL(30, 2) AS money_owed,
       (SELECT min(value) FROM {{attributes}}
        WHERE owner = p.id AND attribute = 'email' AND contains(value, '@')) AS email
FROM patron_record p,
LATERAL (
    SELECT count(*) AS loans,
           count(*) FILTER (days_overdue > 0) AS overdue_loans,
           max(days_overdue) FILTER (days_overdue > 0) AS max_days_overdue,
           min(due_day) FILTER (days_overdue <= 0) AS next_due_day
    FROM {{dated_loans}} loan
    WHERE loan.patron_record_id = p.id
) l,
LATERAL (
    SELECT count(*) AS holds, count(*) FILTER (i.item_status_code = '!') AS ready_holds
    FROM hold_request request
    LEFT JOIN item_record i ON i.id = request.record_id
    WHERE request.patron_record_id = p.id
) h
