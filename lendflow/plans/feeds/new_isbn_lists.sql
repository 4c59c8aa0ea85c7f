SELECT * EXCLUDE (list_kind) FROM {{newest_identifiers}} WHERE list_kind = 'isbn'
