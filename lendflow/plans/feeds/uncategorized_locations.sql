WITH patterns AS (
    SELECT regexp_replace(pattern, '[_!]', '!\0', 'g') AS pattern
    FROM (
        SELECT unnest(location_like) AS pattern FROM category_rule
        UNION
        SELECT exempt_like FROM category_rule
    )
),
locations AS (
    SELECT location_code, lower(trim(location_code, ' ')) AS tidied, count(*) AS n_items
    FROM item_record
    WHERE location_code IS NOT NULL
    GROUP BY location_code
)
SELECT location_code, n_items,
       if(EXISTS (FROM patterns WHERE tidied LIKE pattern ESCAPE '!'), tidied, NULL) AS likely_meant
FROM locations
WHERE NOT EXISTS (FROM patterns WHERE location_code LIKE pattern ESCAPE '!')
