SELECT * EXCLUDE (export_day, late) FROM {{checkout_rows}} WHERE export_day = DATE '2014-06-30'
