WITH lc AS (SELECT * FROM cards QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated DESC) = 1),
bill AS (SELECT * FROM lc WHERE condition = 1 AND NOT coalesce(archived, false) AND state = 3),
s AS (SELECT card_id, sum(hours * 60 + minutes)::BIGINT AS t FROM time_entries GROUP BY card_id),
req AS (SELECT * FROM invoice_requests QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY requested_at) = 1),
res AS (SELECT req.request_id, req.board_id, req.notes, b.title AS board_title, b.space_id, sp.title AS space_title
        FROM req JOIN boards b ON b.id = req.board_id JOIN spaces sp ON sp.id = b.space_id),
sel AS (SELECT DISTINCT request_id, card_id FROM selection),
lines AS (
  SELECT res.request_id || ':' || bill.id::VARCHAR AS id, res.request_id AS invoice_id, bill.id AS card_id,
         bill.title AS card_title, NULL::VARCHAR AS card_description,
         (coalesce(bill.time_spent_sum, 0) + coalesce(s.t, 0))::BIGINT AS time_spent,
         coalesce(bill.time_spent_sum, 0)::BIGINT AS source_time_spent, coalesce(s.t, 0)::BIGINT AS tracked_time_spent,
         coalesce(bill.tags, '[]') AS tags, bill.created AS created_at
  FROM res JOIN sel ON sel.request_id = res.request_id
  JOIN bill ON bill.id = sel.card_id AND bill.board_id = res.board_id
  LEFT JOIN s ON s.card_id = bill.id)
, tot AS (SELECT invoice_id, count(*)::BIGINT AS total_cards, sum(time_spent)::BIGINT AS total_time_spent FROM lines GROUP BY invoice_id)
SELECT lines.invoice_id, lines.id AS line_id, lines.card_id, lines.card_title, lines.source_time_spent,
       lines.tracked_time_spent, lines.time_spent, lines.tags, lines.created_at AS card_created, res.space_id,
       res.space_title, res.board_id, res.board_title, 'draft' AS status, tot.total_cards, tot.total_time_spent,
       res.notes, TIMESTAMPTZ '2026-03-01 00:00:00+00' AS created_at
FROM lines JOIN tot USING (invoice_id) JOIN res ON res.request_id = lines.invoice_id
WHERE lines.invoice_id NOT IN (SELECT id FROM invoices)
