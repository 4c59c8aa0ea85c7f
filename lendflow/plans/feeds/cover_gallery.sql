WITH covers AS (SELECT * FROM {{usable_covers}} WHERE size = 'medium')
SELECT f.category, f.position, f.title,
       coalesce(book.url, disc.url) AS img_link,
       concat('https://catalog.example/record/b', f.bib_num) AS link
FROM {{new_title_feed}} f
LEFT JOIN covers book
    ON book.id_kind = 'isbn' AND book.identifier = regexp_extract(nullif(f.isbn, ''), '^[0-9X]*')
LEFT JOIN covers disc
    ON disc.id_kind = 'upc' AND disc.identifier = regexp_extract(nullif(f.upc, ''), '^[0-9X]*')
WHERE img_link IS NOT NULL
