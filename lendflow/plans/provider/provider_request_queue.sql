WITH titles AS (
    SELECT unnest(['isbn', 'upc']) AS id_kind, unnest([isbn, upc]) AS raw, summary
    FROM {{greatest_identifiers}}
    LEFT JOIN (
        SELECT owner, max(value) AS summary FROM {{attributes}} WHERE attribute = '520$a' GROUP BY 1
    ) ON owner = bib_record_id
),
needs AS (
    SELECT 'cover_small' AS resource, id_kind, raw AS identifier FROM titles
    UNION
    SELECT 'cover_medium', id_kind, regexp_extract(raw, '^[0-9X]*') FROM titles
    UNION
    SELECT 'summary', id_kind, raw FROM titles WHERE coalesce(summary, '') = ''
),
worklist AS {{provider_fetch_worklist}},
queued AS (
    SELECT * FROM worklist
    UNION ALL
    SELECT resource, id_kind, identifier,
           CASE
               WHEN id IS NULL THEN 'never'
               WHEN n_bytes IS NULL THEN 'failed'
               WHEN fetched_gmt < TIMESTAMPTZ '2014-06-16 00:00:00+00' THEN 'stale'
           END AS why,
           0
    FROM needs
    LEFT JOIN {{current_responses}} USING (resource, id_kind, identifier)
    ANTI JOIN worklist USING (resource, id_kind, identifier)
    WHERE identifier <> '' AND why IS NOT NULL
)
SELECT row_number() OVER (ORDER BY feed_rows DESC, id_kind, identifier, resource) AS position,
       queued.*,
       if(id_kind = 'isbn',
          'https://books.example/index.aspx?isbn=' || identifier || '/' || book || '&client=demo',
          'https://media.example/index.php?isbn=/' || disc || '&client=demo&upc=' || identifier
       ) AS url
FROM queued JOIN (
    VALUES ('cover_small', 'SC.GIF', 'sc.gif'),
           ('cover_medium', 'MC.gif', 'mc.gif'),
           ('summary', 'summary.xml', 'avsummary.xml')
) AS files (resource, book, disc) USING (resource)
