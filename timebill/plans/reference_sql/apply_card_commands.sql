WITH ch AS (SELECT * FROM status_changes QUALIFY row_number() OVER (PARTITION BY seq ORDER BY changed_at) = 1),
checked AS (SELECT ch.*, CASE WHEN i.id IS NULL THEN 'unknown_invoice'
                             WHEN ch.status NOT IN ('draft', 'sent', 'paid') THEN 'bad_status' END AS reason
           FROM ch LEFT JOIN invoices i ON i.id = ch.invoice_id),
acc AS (SELECT * FROM checked WHERE reason IS NULL),
last AS (SELECT * FROM acc QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY seq DESC) = 1)
, cmd AS (SELECT l.card_id, acc.seq, acc.invoice_id, CASE WHEN acc.status = 'paid' THEN 2 ELSE 1 END::INTEGER AS target_condition
             FROM acc JOIN invoice_cards l ON l.invoice_id = acc.invoice_id
             QUALIFY row_number() OVER (PARTITION BY l.card_id ORDER BY acc.seq DESC) = 1)
, lc AS (SELECT * FROM cards QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated DESC) = 1)
SELECT lc.id, CASE WHEN cmd.card_id IS NULL THEN lc.condition ELSE cmd.target_condition END AS condition,
       CASE WHEN cmd.card_id IS NULL THEN lc.archived ELSE cmd.target_condition = 2 END AS archived
FROM lc LEFT JOIN cmd ON cmd.card_id = lc.id
