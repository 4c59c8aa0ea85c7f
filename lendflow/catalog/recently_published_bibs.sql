SELECT DISTINCT owner AS bib_record_id
FROM {{attributes}}
WHERE attribute IN ('260$c', '264$c') AND (contains(value, '2013') OR contains(value, '2014'))
