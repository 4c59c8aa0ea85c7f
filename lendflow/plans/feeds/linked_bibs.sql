SELECT DISTINCT bib_record_id FROM bib_record_item_record_link WHERE bibs_display_order = 0
