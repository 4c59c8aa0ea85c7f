WITH RECURSIVE sharing AS (
    SELECT id AS member, contact AS shared
    FROM {{usable_contacts}} JOIN patron_record ON id = patron_record_id
    QUALIFY count(*) OVER (PARTITION BY shared) <= 10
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
SELECT id AS patron_record_id,
       coalesce(label, id) AS household_id,
       count(*) OVER (PARTITION BY household_id) AS household_size
FROM patron_record LEFT JOIN labels ON member = id
