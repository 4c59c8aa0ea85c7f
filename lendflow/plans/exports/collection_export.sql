SELECT * EXCLUDE (bib_record_id, item_record_id) FROM {{collection_rows}}
