WITH lc AS (SELECT * FROM cards QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated DESC) = 1),
bill AS (SELECT id, board_id FROM lc WHERE condition = 1 AND NOT coalesce(archived, false) AND state = 3),
req AS (SELECT request_id, min(board_id) AS board_id FROM selection GROUP BY request_id),
sel AS (SELECT DISTINCT request_id, card_id FROM selection),
counts AS (
  SELECT req.request_id, count(*)::BIGINT AS selected_count,
         count(bill.id)::BIGINT AS selected_billable
  FROM sel JOIN req USING (request_id) LEFT JOIN bill ON bill.id = sel.card_id AND bill.board_id = req.board_id
  GROUP BY req.request_id),
per_board AS (SELECT board_id, count(*)::BIGINT AS n FROM bill GROUP BY board_id)
SELECT req.request_id, req.board_id, coalesce(counts.selected_count, 0)::BIGINT AS selected_count,
       coalesce(per_board.n, 0)::BIGINT AS billable_count,
       coalesce(counts.selected_billable, 0)::BIGINT AS selected_billable,
       coalesce(per_board.n, 0) > 0 AND coalesce(counts.selected_billable, 0) = coalesce(per_board.n, 0) AS all_selected
FROM req LEFT JOIN counts USING (request_id) LEFT JOIN per_board USING (board_id)
