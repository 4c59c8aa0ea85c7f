SELECT i.location_code,
       count(c.item_record_id) AS checked_out,
       count(*) AS total_items,
       100 * count(c.item_record_id) / count(*) AS pct_out
FROM item_record i
LEFT JOIN checkout c ON c.item_record_id = i.id
WHERE i.location_code IS NOT NULL
GROUP BY i.location_code
HAVING checked_out > 0
