SELECT to_timestamp(floor(epoch(c.checkout_gmt) / 3600) * 3600) AS hour_start,
       i.checkout_statistic_group_code_num AS desk,
       count(*) AS loans,
       count(DISTINCT c.patron_record_id) AS patrons
FROM checkout c LEFT JOIN item_record i ON i.id = c.item_record_id
WHERE c.recorded_gmt <= c.checkout_gmt + INTERVAL 48 HOURS
GROUP BY hour_start, desk
