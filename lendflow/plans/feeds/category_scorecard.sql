WITH members AS {{classify_titles}},
stock AS (
    SELECT DISTINCT category, item_record_id FROM members JOIN {{copies}} USING (bib_record_id)
),
demand AS (
    SELECT DISTINCT category, id FROM members JOIN {{title_holds}} USING (bib_record_id)
    WHERE is_ill = false
),
counts AS (
    SELECT r.category,
           (SELECT count(*) FROM members WHERE category = r.category) AS n_bibs,
           (SELECT count(*) FROM stock WHERE category = r.category) AS n_copies,
           (SELECT count(*) FROM stock JOIN checkout USING (item_record_id)
            WHERE category = r.category) AS on_loan,
           (SELECT count(*) FROM demand WHERE category = r.category) AS n_holds
    FROM category_rule r
)
SELECT *,
       100 * on_loan / nullif(n_copies, 0) AS pct_out,
       n_holds / nullif(n_copies, 0) AS holds_per_copy
FROM counts
