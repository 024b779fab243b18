WITH lc AS (SELECT * FROM cards QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated DESC) = 1),
bill AS (SELECT * FROM lc WHERE condition = 1 AND NOT coalesce(archived, false) AND state = 3),
s AS (SELECT card_id, sum(hours * 60 + minutes)::BIGINT AS t FROM time_entries GROUP BY card_id),
billed AS (SELECT l.card_id FROM invoice_cards l JOIN invoices i ON i.id = l.invoice_id)
SELECT bill.id, bill.board_id, coalesce(time_spent_sum, 0)::BIGINT AS source_minutes,
       coalesce(s.t, 0)::BIGINT AS tracked_minutes, (coalesce(time_spent_sum, 0) + coalesce(s.t, 0))::BIGINT AS total_minutes
FROM bill LEFT JOIN s ON s.card_id = bill.id
WHERE bill.id NOT IN (SELECT card_id FROM billed)
