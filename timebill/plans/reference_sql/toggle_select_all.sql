WITH lc AS (SELECT * FROM cards QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated DESC) = 1),
bill AS (SELECT id, board_id FROM lc WHERE condition = 1 AND NOT coalesce(archived, false) AND state = 3),
req AS (SELECT request_id, min(board_id) AS board_id FROM selection GROUP BY request_id),
sel AS (SELECT DISTINCT request_id, card_id FROM selection),
cov AS (
  SELECT req.request_id, req.board_id,
         (SELECT count(*) FROM bill WHERE bill.board_id = req.board_id) AS billable_count,
         (SELECT count(*) FROM sel JOIN bill ON bill.id = sel.card_id AND bill.board_id = req.board_id
           WHERE sel.request_id = req.request_id) AS selected_billable
  FROM req)
SELECT cov.request_id, bill.id AS card_id
FROM cov JOIN bill ON bill.board_id = cov.board_id
WHERE NOT (cov.billable_count > 0 AND cov.selected_billable = cov.billable_count)
