WITH lc AS (SELECT * FROM cards QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated DESC) = 1),
sel AS (SELECT DISTINCT request_id, board_id, card_id FROM selection)
SELECT sel.request_id, sel.card_id, sel.board_id, lc.state, lc.archived
FROM sel JOIN lc ON lc.id = sel.card_id AND lc.board_id = sel.board_id AND lc.condition = 1
