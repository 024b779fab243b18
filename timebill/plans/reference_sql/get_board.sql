WITH lc AS (SELECT * FROM cards QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated DESC) = 1),
wanted AS (SELECT DISTINCT board_id AS id FROM invoice_requests),
nested AS (SELECT board_id, list(struct_pack(id := id, title := title, state := state, time_spent_sum := time_spent_sum,
                                             archived := archived, condition := condition) ORDER BY id) AS cards
           FROM lc WHERE board_id IN (SELECT id FROM wanted) GROUP BY board_id)
SELECT b.id, b.space_id, b.title, b.description, b.created, b.updated, b.external_id, b.default_card_type_id,
       b.automove_cards, b.columns, b.lanes, coalesce(n.cards, []) AS cards
FROM boards b LEFT JOIN nested n ON n.board_id = b.id
WHERE b.id IN (SELECT id FROM wanted)
