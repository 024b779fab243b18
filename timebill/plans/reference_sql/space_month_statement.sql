WITH c AS (SELECT id, arg_max(board_id, updated) AS board_id FROM cards GROUP BY id),
w AS (SELECT b.space_id, date_trunc('month', e.date)::DATE AS month, e.hours * 60 + e.minutes AS worked
      FROM time_entries e LEFT JOIN c ON c.id = e.card_id LEFT JOIN boards b ON b.id = c.board_id),
m AS (SELECT invoice_id, sum(coalesce(time_spent, 0)) AS minutes FROM invoice_cards GROUP BY invoice_id),
i AS (SELECT i.space_id, date_trunc('month', timezone('UTC', i.created_at))::DATE AS month, i.status,
             coalesce(m.minutes, 0) AS minutes, (coalesce(m.minutes, 0) * 850 + 30) // 60 AS rub
      FROM invoices i LEFT JOIN m ON m.invoice_id = i.id),
u AS (SELECT space_id, month, worked, 0 AS n, 0 AS minutes, 0 AS rub, 0 AS paid FROM w
      UNION ALL SELECT space_id, month, 0, 1, minutes, rub, CASE WHEN status = 'paid' THEN rub ELSE 0 END FROM i)
SELECT space_id, month, sum(worked)::BIGINT AS worked_minutes, sum(n)::BIGINT AS invoice_count,
       sum(minutes)::BIGINT AS invoiced_minutes, sum(rub)::BIGINT AS invoiced_rub, sum(paid)::BIGINT AS paid_rub
FROM u GROUP BY space_id, month
