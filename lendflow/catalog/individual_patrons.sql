SELECT id AS patron_record_id FROM patron_record WHERE ptype_code <> 15
