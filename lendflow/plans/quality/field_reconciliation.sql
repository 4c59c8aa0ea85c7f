WITH whole AS (
    SELECT *, coalesce(marc_tag IS NOT NULL AND starts_with(field_content, '|'), false) AS coded
    FROM varfield
),
derived AS (
    SELECT record_id, marc_tag, piece[1] AS tag, piece[2:] AS content
    FROM (SELECT *, unnest(string_split(field_content, '|')) AS piece FROM whole WHERE coded)
    WHERE piece <> ''
    UNION ALL
    SELECT record_id, marc_tag, NULL, field_content FROM whole WHERE NOT coded
)
SELECT record_id, marc_tag, tag, content,
       count(*) FILTER (side = 'expected') AS n_expected,
       count(*) FILTER (side = 'found') AS n_found
FROM (
    SELECT *, 'expected' AS side FROM derived
    UNION ALL
    SELECT record_id, marc_tag, tag, content, 'found' FROM subfield
)
GROUP BY record_id, marc_tag, tag, content
HAVING n_expected <> n_found
