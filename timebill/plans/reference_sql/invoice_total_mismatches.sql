WITH t AS (SELECT invoice_id, count(*)::BIGINT AS n, sum(time_spent)::BIGINT AS m FROM invoice_cards GROUP BY invoice_id),
j AS (SELECT i.id, i.total_cards AS stored_cards, coalesce(t.n, 0)::BIGINT AS line_cards,
             i.total_time_spent AS stored_time_spent, coalesce(t.m, 0)::BIGINT AS line_time_spent
      FROM invoices i LEFT JOIN t ON t.invoice_id = i.id)
SELECT * FROM j WHERE stored_cards IS DISTINCT FROM line_cards OR stored_time_spent IS DISTINCT FROM line_time_spent
