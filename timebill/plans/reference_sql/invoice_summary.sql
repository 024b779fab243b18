WITH t AS (SELECT invoice_id, count(*)::BIGINT AS n, sum(time_spent)::BIGINT AS m FROM invoice_cards GROUP BY invoice_id)
SELECT i.id, i.space_id, i.space_title, i.board_id, i.board_title, i.status, i.notes, i.created_at, i.updated_at,
       coalesce(t.n, 0)::BIGINT AS total_cards, coalesce(t.m, 0)::BIGINT AS total_time_spent
FROM invoices i LEFT JOIN t ON t.invoice_id = i.id
