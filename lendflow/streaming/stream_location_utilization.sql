SELECT i.location_code,
       count(*) AS total_items,
       count(c.item_record_id) AS checked_out,
       100 * count(c.item_record_id) / count(*) AS pct_out,
       max(c.checkout_gmt) AS last_checkout_gmt
FROM item_record i LEFT JOIN checkout c ON c.item_record_id = i.id
WHERE i.location_code IS NOT NULL
GROUP BY i.location_code
