SELECT *, timezone('UTC', due_gmt)::DATE AS due_day,
       (DATE '2014-06-30' - due_day)::INT AS days_overdue
FROM checkout
