WITH lc AS (SELECT * FROM cards QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated DESC) = 1),
last AS (SELECT l.card_id, i.id AS invoice_id, i.status FROM invoice_cards l JOIN invoices i ON i.id = l.invoice_id
         QUALIFY row_number() OVER (PARTITION BY l.card_id ORDER BY i.updated_at DESC NULLS LAST, i.id) = 1)
SELECT last.card_id, last.invoice_id, last.status, lc.condition,
       CASE WHEN last.status = 'paid' THEN 2 ELSE 1 END AS target_condition
FROM last JOIN lc ON lc.id = last.card_id
WHERE lc.condition <> CASE WHEN last.status = 'paid' THEN 2 ELSE 1 END
