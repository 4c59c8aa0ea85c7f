SELECT * EXCLUDE (days_overdue) FROM {{loan_notice_rows}} WHERE days_overdue = -2
