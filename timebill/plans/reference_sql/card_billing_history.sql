WITH j AS (SELECT l.card_id, l.invoice_id, l.time_spent, i.status, i.created_at
           FROM invoice_cards l JOIN invoices i ON i.id = l.invoice_id),
agg AS (SELECT card_id, count(DISTINCT invoice_id)::BIGINT AS invoice_count,
               sum(coalesce(time_spent, 0))::BIGINT AS billed_minutes FROM j GROUP BY card_id),
last AS (SELECT card_id, invoice_id AS last_invoice_id, status AS last_status FROM j
         QUALIFY row_number() OVER (PARTITION BY card_id ORDER BY created_at DESC NULLS FIRST, invoice_id) = 1)
SELECT agg.card_id, invoice_count, billed_minutes, last_invoice_id, last_status FROM agg JOIN last USING (card_id)
