WITH RECURSIVE sharing AS (
    SELECT bib_record_id AS member, item_record_id AS shared FROM bib_record_item_record_link
),
neighbours AS (
    SELECT DISTINCT a.member, b.member AS other FROM sharing a JOIN sharing b USING (shared)
),
reach(member, other) AS (
    SELECT member, member FROM sharing
    UNION
    SELECT n.member, r.other FROM neighbours n JOIN reach r ON r.member = n.other
    WHERE r.other < n.member
),
labels AS (SELECT member, min(other) AS label FROM reach GROUP BY member)
SELECT member AS bib_record_id, label AS group_id, n_bibs, n_items
FROM labels
JOIN (
    SELECT label, count(DISTINCT member) AS n_bibs, count(DISTINCT shared) AS n_items
    FROM labels JOIN sharing USING (member)
    GROUP BY label
) USING (label)
WHERE n_bibs > 1
