WITH overdue AS (
    SELECT p.*, least(days_overdue // 7, 8)::INT AS week
    FROM {{dated_loans}} JOIN patron_record p ON p.id = patron_record_id
    WHERE days_overdue > 0
),
worst AS (SELECT id, ptype_code, owed_amt, max(week) AS week FROM overdue GROUP BY ALL)
SELECT o.ptype_code, o.week, count(*) AS loans, count(DISTINCT o.id) AS patrons,
       (SELECT round(coalesce(sum(w.owed_amt), 0), 2) FROM worst w
        WHERE w.ptype_code IS NOT DISTINCT FROM o.ptype_code AND w.week = o.week
       )::DECIMAL(38, 2) AS money_owed,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY o.ptype_code) AS pct_of_type
FROM overdue o
GROUP BY o.ptype_code, o.week
