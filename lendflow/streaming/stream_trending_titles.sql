SELECT last_day,
       row_number() OVER (PARTITION BY last_day ORDER BY count(*) DESC, bib_record_id)::INT
           AS position,
       bib_record_id,
       count(*) AS n_holds
FROM (
    SELECT bib_record_id, timezone('UTC', placed_gmt)::DATE + unnest(range(7))::INT AS last_day
    FROM {{title_holds}}
    WHERE is_ill = false AND recorded_gmt <= placed_gmt + INTERVAL 48 HOURS
)
GROUP BY last_day, bib_record_id
QUALIFY position <= 10
