SELECT b.record_id AS bib_record_id,
       max(a.value) FILTER (a.attribute = '020$a') AS isbn,
       max(a.value) FILTER (a.attribute = '024$a') AS upc
FROM bib_record b
LEFT JOIN {{attributes}} a ON a.owner = b.record_id
GROUP BY b.record_id
