WITH wanted AS (
    SELECT unnest(['isbn', 'upc']) AS id_kind, unnest([isbn, upc]) AS raw, summary
    FROM {{new_title_feed}}
),
needs AS (
    SELECT 'cover_small' AS resource, id_kind, raw AS identifier FROM wanted
    UNION ALL
    SELECT 'cover_medium', id_kind, regexp_extract(raw, '^[0-9X]*') FROM wanted
    UNION ALL
    SELECT 'summary', id_kind, raw FROM wanted WHERE coalesce(summary, '') = ''
)
SELECT resource, id_kind, identifier,
       CASE
           WHEN id IS NULL THEN 'never'
           WHEN n_bytes IS NULL THEN 'failed'
           WHEN fetched_gmt < TIMESTAMPTZ '2014-06-16 00:00:00+00' THEN 'stale'
       END AS reason,
       count(*) AS feed_rows
FROM needs LEFT JOIN {{current_responses}} USING (resource, id_kind, identifier)
WHERE identifier <> '' AND reason IS NOT NULL
GROUP BY ALL
