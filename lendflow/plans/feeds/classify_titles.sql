WITH shelved AS (
    SELECT DISTINCT category, bib_record_id
    FROM (SELECT category, unnest(location_like) AS pattern FROM category_rule)
    JOIN {{copies}} ON location_code LIKE regexp_replace(pattern, '[_!]', '!\0', 'g') ESCAPE '!'
),
called AS (
    SELECT DISTINCT category, owner AS bib_record_id
    FROM category_rule
    JOIN (SELECT * FROM {{attributes}} WHERE attribute = '092$a') ON CASE call_test
        WHEN 'prefix' THEN starts_with(value, call_low)
        WHEN 'inside' THEN value >= call_low AND value < call_high
        WHEN 'outside' THEN value < call_low OR value > call_high
    END
)
SELECT r.category, b.record_id AS bib_record_id
FROM category_rule r
JOIN bib_record b
    ON (r.language_is IS NULL OR b.language_code = r.language_is)
   AND (r.format_is IS NULL OR b.bcode2 = r.format_is)
   AND (r.format_not IS NULL OR b.bcode2 <> r.format_not)
LEFT JOIN shelved s ON s.category = r.category AND s.bib_record_id = b.record_id
LEFT JOIN called c ON c.category = r.category AND c.bib_record_id = b.record_id
WHERE (r.location_like IS NULL OR s.category IS NOT NULL)
  AND (r.call_test IS NULL OR c.category IS NOT NULL)
  AND NOT (r.no_serials AND b.record_id IN (SELECT record_id FROM subfield WHERE marc_tag = '022'))
