SELECT email,
       trim(title, ' :/.') || ': https://catalog.example/record/b' || bib_num AS line,
       count(*) AS n_times,
       min(placed_gmt) AS first_placed_gmt,
       max(placed_gmt) AS last_placed_gmt
FROM {{stream_new_holds}}
WHERE email IS NOT NULL AND title IS NOT NULL
GROUP BY email, line
