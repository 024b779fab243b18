WITH ch AS (SELECT * FROM status_changes QUALIFY row_number() OVER (PARTITION BY seq ORDER BY changed_at) = 1),
checked AS (SELECT ch.*, CASE WHEN i.id IS NULL THEN 'unknown_invoice'
                             WHEN ch.status NOT IN ('draft', 'sent', 'paid') THEN 'bad_status' END AS reason
           FROM ch LEFT JOIN invoices i ON i.id = ch.invoice_id),
acc AS (SELECT * FROM checked WHERE reason IS NULL),
last AS (SELECT * FROM acc QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY seq DESC) = 1)
SELECT i.id, CASE WHEN last.seq IS NULL THEN i.status ELSE last.status END AS status,
       CASE WHEN last.seq IS NULL THEN i.updated_at ELSE last.changed_at END AS updated_at
FROM invoices i LEFT JOIN last ON last.invoice_id = i.id
