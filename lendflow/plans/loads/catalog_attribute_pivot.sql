WITH lists AS (
    SELECT owner, replace(attribute, '264$c', '260$c') AS kind, list(value ORDER BY value) AS found
    FROM {{attributes}}
    WHERE value IS NOT NULL
    GROUP BY ALL
    UNION ALL
    SELECT bib_record_id, 'location', list(DISTINCT location_code ORDER BY location_code)
    FROM {{copies}}
    WHERE location_code IS NOT NULL
    GROUP BY ALL
)
SELECT b.record_id AS bib_record_id,
       coalesce(any_value(found) FILTER (kind = '245$a'), []) AS titles,
       coalesce(any_value(found) FILTER (kind = '020$a'), []) AS isbns,
       coalesce(any_value(found) FILTER (kind = '024$a'), []) AS upcs,
       coalesce(any_value(found) FILTER (kind = '010$a'), []) AS lccns,
       coalesce(any_value(found) FILTER (kind = '092$a'), []) AS call_numbers,
       coalesce(any_value(found) FILTER (kind = '260$c'), []) AS publication_dates,
       coalesce(any_value(found) FILTER (kind = '520$a'), []) AS summaries,
       coalesce(any_value(found) FILTER (kind = 'location'), []) AS locations,
       b.record_id IN (SELECT record_id FROM subfield WHERE marc_tag = '022') AS is_serial
FROM bib_record b LEFT JOIN lists ON owner = b.record_id
GROUP BY b.record_id
