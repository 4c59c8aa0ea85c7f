SELECT resource[7:] AS size, id_kind, identifier,
       concat_ws('/', 'https://covers.example', size, id_kind, identifier) AS url
FROM {{current_responses}}
WHERE resource IN ('cover_small', 'cover_medium') AND n_bytes > 100
