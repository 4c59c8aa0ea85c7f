WITH counts(table_name, rows_read, rows_loaded) AS (
    SELECT 'record_metadata', count(*), count(id) FROM record_metadata
    UNION ALL SELECT 'patron_record', count(*), count(id) FROM patron_record
    UNION ALL SELECT 'bib_record', count(*), count(record_id) FROM bib_record
    UNION ALL SELECT 'bib_record_property', count(*), count(bib_record_id) FROM bib_record_property
    UNION ALL SELECT 'item_record', count(*), count(id) FROM item_record
    UNION ALL
    SELECT 'bib_record_item_record_link', count(*), count(bib_record_id)
    FROM bib_record_item_record_link
    UNION ALL
    SELECT 'checkout', count(*), count(item_record_id) FILTER (
        patron_record_id IS NOT NULL AND checkout_gmt IS NOT NULL AND due_gmt IS NOT NULL)
    FROM checkout
    UNION ALL
    SELECT 'hold_request', count(*), count(id) FILTER (
        patron_record_id IS NOT NULL AND record_id IS NOT NULL AND placed_gmt IS NOT NULL)
    FROM hold_request
    UNION ALL
    SELECT 'varfield', count(*), count(record_id) FILTER (field_content IS NOT NULL) FROM varfield
    UNION ALL
    SELECT 'subfield', count(*), count(record_id) FILTER (content IS NOT NULL) FROM subfield
)
SELECT *, rows_read - rows_loaded AS rows_quarantined FROM counts
