WITH t AS (SELECT invoice_id, sum(coalesce(time_spent, 0))::BIGINT AS m FROM invoice_cards GROUP BY invoice_id),
h AS (SELECT i.*, ((coalesce(t.m, 0) * 850 + 30) // 60)::BIGINT AS amount FROM invoices i LEFT JOIN t ON t.invoice_id = i.id)
SELECT id,
       CASE WHEN space_title IS NULL OR space_title = '' THEN 'Untitled Space' ELSE space_title END AS space_label,
       CASE WHEN board_title IS NULL OR board_title = '' THEN 'Untitled Board' ELSE board_title END AS board_label,
       CASE status WHEN 'draft' THEN 'Draft' WHEN 'sent' THEN 'Sent' WHEN 'paid' THEN 'Paid' ELSE status END AS status_label,
       total_cards, CASE WHEN total_time_spent IS NULL OR total_time_spent = 0 THEN '—' WHEN total_time_spent // 60 = 0 THEN (total_time_spent % 60)::VARCHAR || 'm' WHEN total_time_spent % 60 = 0 THEN (total_time_spent // 60)::VARCHAR || 'h' ELSE (total_time_spent // 60)::VARCHAR || 'h ' || (total_time_spent % 60)::VARCHAR || 'm' END AS time_label, 850::BIGINT AS rate, amount AS amount_rub,
       replace(format('{:,}', amount), ',', chr(160)) || chr(160) || '₽' AS amount_label,
       coalesce(strftime(timezone('UTC', created_at), '%d.%m.%Y'), '—') AS created_label, notes
FROM h
