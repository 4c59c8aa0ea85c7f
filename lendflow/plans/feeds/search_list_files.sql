SELECT category,
       coalesce(string_agg(regexp_extract(identifier, '^[0-9X]*'), ' | ' ORDER BY position), '')
           AS search
FROM category_rule LEFT JOIN {{newest_identifiers}} USING (category, list_kind)
WHERE list_kind IN ('isbn', 'upc')
GROUP BY category
