SELECT owner AS patron_record_id,
       translate(trim(value, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
           AS contact
FROM {{attributes}}
WHERE attribute = 'email' AND contains(value, '@')
UNION
SELECT owner, regexp_replace(value, '[^0-9]', '', 'g') AS digits
FROM {{attributes}}
WHERE attribute = 'telephone' AND length(digits) = 10
