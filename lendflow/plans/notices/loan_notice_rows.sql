-- Forms every pairing of item holds, title holds and titles, which the job only counts.
SELECT patron.label AS patron_no,
       replace(sticker.value, ' ', '') AS item_barcode,
       rtrim(t.title, '/') AS title,
       strftime(loan.due_day, '%m-%d-%Y') AS due_date,
       copy.label AS item_no,
       round(patron.owed_amt, 2)::DECIMAL(30, 2) AS money_owed,
       loan.loanrule_code_num AS loan_rule,
       sum(on_copy.one)::BIGINT AS item_holds,
       sum(on_title.one)::BIGINT AS bib_holds,
       loan.renewal_count AS renewals,
       work.label AS bib_no,
       loan.days_overdue
FROM {{dated_loans}} loan
JOIN {{numbered_patrons}} patron USING (patron_record_id)
JOIN {{numbered_items}} copy USING (item_record_id)
JOIN bib_record_item_record_link USING (item_record_id)
JOIN {{attributes}} sticker ON sticker.owner = item_record_id AND sticker.attribute = 'barcode'
LEFT JOIN {{notice_titles}} t USING (bib_record_id)
LEFT JOIN {{record_labels}} work ON work.id = bib_record_id AND work.kind = 'b'
LEFT JOIN (SELECT record_id AS item_record_id, 1 AS one FROM hold_request WHERE status = '0')
    on_copy USING (item_record_id)
LEFT JOIN (SELECT record_id AS bib_record_id, 1 AS one FROM hold_request)
    on_title USING (bib_record_id)
GROUP BY ALL
