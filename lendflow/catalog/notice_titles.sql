SELECT owner AS bib_record_id, coalesce(full_title.value, brief_title.value) AS title
FROM (SELECT * FROM {{attributes}} WHERE attribute = '245$a') full_title
FULL JOIN (SELECT * FROM {{attributes}} WHERE attribute = 'brief title') brief_title USING (owner)
