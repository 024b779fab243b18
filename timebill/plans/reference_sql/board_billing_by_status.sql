WITH t AS (SELECT invoice_id, sum(coalesce(time_spent, 0))::BIGINT AS m FROM invoice_cards GROUP BY invoice_id),
a AS (SELECT i.id, i.board_id, i.status, coalesce(t.m, 0)::BIGINT AS m FROM invoices i LEFT JOIN t ON t.invoice_id = i.id)
SELECT board_id, status, count(*)::BIGINT AS invoice_count, sum(m)::BIGINT AS billed_minutes,
       sum((m * 850 + 30) // 60)::BIGINT AS amount_rub
FROM a GROUP BY board_id, status
