WITH ledger(job, attempt, n_rows) AS (
    SELECT 'location_utilization_report', 1, count(*) FROM {{location_utilization_report}}
    UNION ALL SELECT 'hold_limit_patrons', 1, count(*) FROM {{hold_limit_patrons}}
    UNION ALL SELECT 'hold_limit_summary', 1, count(*) FROM {{hold_limit_summary}}
    UNION ALL SELECT 'daily_checkout_export', 1, count(*) FROM {{daily_checkout_export}}
    UNION ALL SELECT 'collection_export', 2, count(*) FROM {{collection_export}}
    UNION ALL SELECT 'pickup_notices', 2, count(*) FROM {{pickup_notices}}
    UNION ALL SELECT 'overdue_notices', 2, count(*) FROM {{overdue_notices}}
    UNION ALL SELECT 'renewal_notices', 2, count(*) FROM {{renewal_notices}}
    UNION ALL SELECT 'search_list_files', 2, count(*) FROM {{search_list_files}}
    UNION ALL SELECT 'rss_feed_files', 2, count(feed_days) FROM category_rule
    UNION ALL SELECT 'gallery_json_files', 2, count(*) FROM {{gallery_json_files}}
)
SELECT job, DATE '2014-06-30' AS as_of, attempt, n_rows FROM ledger
