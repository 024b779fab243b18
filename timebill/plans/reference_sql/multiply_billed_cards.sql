SELECT l.card_id, count(DISTINCT l.invoice_id)::BIGINT AS invoice_count,
       sum(coalesce(l.time_spent, 0))::BIGINT AS billed_minutes,
       count(DISTINCT CASE WHEN i.status = 'paid' THEN l.invoice_id END)::BIGINT AS paid_invoice_count
FROM invoice_cards l JOIN invoices i ON i.id = l.invoice_id
GROUP BY l.card_id HAVING count(DISTINCT l.invoice_id) >= 2
