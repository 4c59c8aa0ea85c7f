SELECT * EXCLUDE (days_overdue), days_overdue // 7 AS week
FROM {{loan_notice_rows}}
WHERE days_overdue IN (7, 14, 21, 28, 35, 42, 49)
