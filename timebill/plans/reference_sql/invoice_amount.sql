WITH t AS (SELECT invoice_id, sum(coalesce(time_spent, 0))::BIGINT AS m FROM invoice_cards GROUP BY invoice_id)
SELECT i.id, coalesce(t.m, 0)::BIGINT AS billed_minutes, ((coalesce(t.m, 0) * 850 + 30) // 60)::BIGINT AS amount_rub
FROM invoices i LEFT JOIN t ON t.invoice_id = i.id
