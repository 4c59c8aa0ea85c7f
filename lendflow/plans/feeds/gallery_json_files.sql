SELECT category,
       count(position) OVER (PARTITION BY category ORDER BY position)::INT AS slot,
       title, img_link, link
FROM category_rule LEFT JOIN {{cover_gallery}} USING (category)
WHERE feed_days IS NOT NULL
