WITH covers AS {{usable_covers}}
SELECT t.*,
       (SELECT arg_min(url, id_kind) FROM covers
        WHERE size = 'small' AND identifier = if(id_kind = 'isbn', t.isbn, t.upc)
          AND id_kind IN ('isbn', 'upc')) AS small_url,
       coalesce(book.url, disc.url) AS medium_url
FROM {{greatest_identifiers}} t
LEFT JOIN covers book ON book.size = 'medium' AND book.id_kind = 'isbn'
    AND book.identifier = regexp_extract(nullif(t.isbn, ''), '^[0-9X]*')
LEFT JOIN covers disc ON disc.size = 'medium' AND disc.id_kind = 'upc'
    AND disc.identifier = regexp_extract(nullif(t.upc, ''), '^[0-9X]*')
