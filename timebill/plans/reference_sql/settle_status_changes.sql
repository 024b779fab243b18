WITH ch AS (SELECT * FROM status_changes QUALIFY row_number() OVER (PARTITION BY seq ORDER BY changed_at) = 1),
checked AS (SELECT ch.*, CASE WHEN i.id IS NULL THEN 'unknown_invoice'
                             WHEN ch.status NOT IN ('draft', 'sent', 'paid') THEN 'bad_status' END AS reason
           FROM ch LEFT JOIN invoices i ON i.id = ch.invoice_id),
acc AS (SELECT * FROM checked WHERE reason IS NULL),
last AS (SELECT * FROM acc QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY seq DESC) = 1)
, n AS (SELECT invoice_id, count(*)::BIGINT AS n FROM invoice_cards GROUP BY invoice_id)
SELECT checked.seq, checked.invoice_id, checked.status, checked.reason IS NULL AS accepted, checked.reason,
       CASE WHEN checked.reason IS NULL THEN coalesce(n.n, 0) ELSE 0 END::BIGINT AS lines
FROM checked LEFT JOIN n ON n.invoice_id = checked.invoice_id
