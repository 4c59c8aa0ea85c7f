WITH found AS (
    SELECT DISTINCT owner AS record_id, if(attribute = '020$a', 'isbn', 'upc') AS id_kind,
           value AS raw,
           regexp_extract(value, '^[0-9X]*') AS search_token,
           nullif(upper(regexp_extract(replace(value, '-', ''), '[0-9]+[xX]?')), '') AS cleaned
    FROM {{attributes}}
    WHERE attribute IN ('020$a', '024$a') AND value IS NOT NULL
),
digits AS (
    SELECT *, list_transform(string_split(cleaned, ''), lambda c: strpos('0123456789X', c) - 1) AS d
    FROM found
),
judged AS (
    SELECT *,
           id_kind = 'isbn' AND regexp_full_match(cleaned, '[0-9]{9}[0-9X]')
               AND list_sum(list_transform(d, lambda x, i: x * (11 - i))) % 11 = 0 AS is_short,
           id_kind = 'isbn' AND regexp_full_match(cleaned, '97[89][0-9]{10}')
               AND list_sum(list_transform(d, lambda x, i: x * (3 - i % 2 * 2))) % 10 = 0
               AS is_long,
           id_kind = 'upc' AND regexp_full_match(cleaned, '[0-9]{12}')
               AND list_sum(list_transform(d, lambda x, i: x * (1 + i % 2 * 2))) % 10 = 0 AS is_upc,
           list_sum(list_transform([9, 7, 8] || d[1:9], lambda x, i: x * (3 - i % 2 * 2))) AS stem
    FROM digits
)
SELECT record_id, id_kind, raw, search_token, cleaned,
       coalesce(is_short OR is_long OR is_upc, false) AS is_valid,
       CASE
           WHEN is_long THEN cleaned
           WHEN is_short THEN '978' || cleaned[1:9] || (10 - stem % 10) % 10
       END AS isbn13
FROM judged
