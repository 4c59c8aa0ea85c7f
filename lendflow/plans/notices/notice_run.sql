WITH runs AS (
    SELECT n::INT AS days_ago, DATE '2014-06-30' - days_ago AS run_day FROM range(2) t(n)
),
kinds(prefix, suffix, folder, overdue_by) AS (
    VALUES ('holds', '', 'Holds', NULL), ('renew', '', 'Renew', -2)
    UNION ALL
    SELECT 'overdue', '_' || week, 'Overdue', 7 * week FROM range(1, 8) t(week)
),
notices AS (
    SELECT patron_no, days_overdue FROM {{loan_notice_rows}}
    WHERE days_overdue IN (-2, -1) OR (days_overdue BETWEEN 7 AND 50 AND days_overdue % 7 <= 1)
    UNION ALL
    SELECT patron_no, NULL FROM {{pickup_notices}}
)
SELECT run_day,
       prefix || strftime(run_day, '%m%d%y') || suffix AS name,
       if(days_ago = 0, folder, 'archive') AS folder,
       count(patron_no) AS n_rows,
       count(DISTINCT patron_no) AS n_patrons
FROM (FROM runs, kinds)
LEFT JOIN notices ON days_overdue IS NOT DISTINCT FROM overdue_by + days_ago
GROUP BY ALL
