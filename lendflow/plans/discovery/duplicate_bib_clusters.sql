WITH RECURSIVE keys AS (
    SELECT owner, attribute,
           if(attribute = '020$a', regexp_extract(value, '^[0-9X]*'), trim(value, ' ')) AS key
    FROM {{attributes}} JOIN bib_record ON record_id = owner
    WHERE attribute IN ('020$a', '010$a', '001')
),
sharing AS (
    SELECT DISTINCT owner AS member, attribute || ':' || key AS shared
    FROM keys
    WHERE if(attribute = '020$a', length(key) IN (10, 13), key <> '')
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
SELECT record_id AS bib_record_id,
       coalesce(label, record_id) AS cluster_id,
       count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM bib_record LEFT JOIN labels ON member = record_id
