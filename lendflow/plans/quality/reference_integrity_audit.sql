WITH refs(check_name, id, register) AS (
    SELECT 'loan_item', item_record_id, 'item' FROM checkout
    UNION ALL SELECT 'loan_patron', patron_record_id, 'patron' FROM checkout
    UNION ALL SELECT 'hold_patron', patron_record_id, 'patron' FROM hold_request
    UNION ALL SELECT 'hold_target', record_id, 'bib or item' FROM hold_request
    UNION ALL SELECT 'link_bib', bib_record_id, 'bib' FROM bib_record_item_record_link
    UNION ALL SELECT 'link_item', item_record_id, 'item' FROM bib_record_item_record_link
    UNION ALL SELECT 'bib_property', record_id, 'property' FROM bib_record
    UNION ALL SELECT 'bib_number', record_id, 'number b' FROM bib_record
    UNION ALL SELECT 'item_number', id, 'number i' FROM item_record
    UNION ALL SELECT 'patron_number', id, 'number p' FROM patron_record
    UNION ALL SELECT 'subfield_owner', record_id, 'record' FROM subfield
    UNION ALL SELECT 'varfield_owner', record_id, 'record' FROM varfield
),
registers(id, register) AS (
    SELECT id, unnest(['item', 'bib or item']) FROM item_record
    UNION SELECT record_id, unnest(['bib', 'bib or item']) FROM bib_record
    UNION SELECT id, 'patron' FROM patron_record
    UNION SELECT bib_record_id, 'property' FROM bib_record_property
    UNION SELECT id, unnest(['record', 'number ' || record_type_code]) FROM record_metadata
),
checks AS (
    SELECT unnest([
        'loan_item', 'loan_patron', 'hold_patron', 'hold_target', 'link_bib', 'link_item',
        'bib_property', 'bib_number', 'item_number', 'patron_number', 'subfield_owner',
        'varfield_owner'
    ]) AS check_name
)
SELECT check_name,
       count(r.register) AS n_rows,
       count(r.register) - count(r.id) AS n_null,
       count(r.id) FILTER (known.id IS NULL) AS n_dangling,
       count(DISTINCT r.id) FILTER (known.id IS NULL) AS n_missing_ids
FROM checks
LEFT JOIN refs r USING (check_name)
LEFT JOIN registers known ON known.id = r.id AND known.register = r.register
GROUP BY check_name
