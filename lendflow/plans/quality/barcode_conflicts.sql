SELECT replace(a.value, ' ', '') AS barcode,
       count(DISTINCT i.id) AS n_items,
       count(DISTINCT c.item_record_id) AS n_on_loan,
       min(i.id) AS first_item_id,
       max(i.id) AS last_item_id
FROM {{attributes}} a
JOIN item_record i ON i.id = a.owner
LEFT JOIN checkout c ON c.item_record_id = i.id
WHERE a.attribute = 'barcode' AND barcode <> ''
GROUP BY barcode
HAVING n_items > 1
