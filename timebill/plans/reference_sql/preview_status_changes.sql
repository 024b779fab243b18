WITH ch AS (SELECT * FROM status_changes QUALIFY row_number() OVER (PARTITION BY seq ORDER BY changed_at) = 1),
checked AS (SELECT ch.*, CASE WHEN i.id IS NULL THEN 'unknown_invoice'
                             WHEN ch.status NOT IN ('draft', 'sent', 'paid') THEN 'bad_status' END AS reason
           FROM ch LEFT JOIN invoices i ON i.id = ch.invoice_id),
acc AS (SELECT * FROM checked WHERE reason IS NULL),
last AS (SELECT * FROM acc QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY seq DESC) = 1)
, prev AS (SELECT acc.seq, acc.invoice_id, acc.status AS new_status,
       CASE WHEN row_number() OVER (PARTITION BY acc.invoice_id ORDER BY acc.seq) = 1 THEN i.status
            ELSE lag(acc.status) OVER (PARTITION BY acc.invoice_id ORDER BY acc.seq) END AS old_status
  FROM acc JOIN invoices i ON i.id = acc.invoice_id)
SELECT seq, invoice_id, old_status, new_status,
       CASE WHEN old_status IS NOT DISTINCT FROM new_status THEN 'noop' WHEN new_status = 'paid' THEN 'archive'
            WHEN old_status IS NOT DISTINCT FROM 'paid' THEN 'unarchive' ELSE 'status_only' END AS action
FROM prev
