WITH lc AS (SELECT * FROM cards QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated DESC) = 1),
bill AS (SELECT id, board_id FROM lc WHERE condition = 1 AND NOT coalesce(archived, false) AND state = 3),
start AS (SELECT DISTINCT request_id, card_id FROM selection),
flips AS (SELECT t.request_id, t.card_id FROM selection_toggles t JOIN bill ON bill.id = t.card_id AND bill.board_id = t.board_id),
everything AS (SELECT request_id, card_id, 1 AS n FROM start UNION ALL SELECT request_id, card_id, 1 AS n FROM flips)
SELECT request_id, card_id FROM everything GROUP BY request_id, card_id HAVING sum(n) % 2 = 1
