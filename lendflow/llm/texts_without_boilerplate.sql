WITH lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS trimmed
    FROM (
        SELECT doc_id, source, unnest(string_split(text, chr(10))) AS line,
            generate_subscripts(string_split(text, chr(10)), 1) AS place
        FROM documents
    )
), sites AS (
    SELECT source, count(*) AS n_pages FROM documents GROUP BY source
), common AS (
    SELECT source, trimmed, true AS is_common
    FROM lines JOIN sites USING (source) WHERE trimmed <> ''
    GROUP BY source, trimmed, n_pages
    HAVING count(DISTINCT doc_id) >= 4 AND count(DISTINCT doc_id) / n_pages > 0.02
), cleaned AS (
    SELECT doc_id,
        coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (is_common IS NULL), '') AS text,
        count(*) AS n_lines, count(is_common) AS n_lines_dropped
    FROM lines LEFT JOIN common USING (source, trimmed)
    GROUP BY doc_id
)
SELECT doc_id, source, cleaned.text, coalesce(n_lines, 0) AS n_lines,
    coalesce(n_lines_dropped, 0) AS n_lines_dropped
FROM documents LEFT JOIN cleaned USING (doc_id)
