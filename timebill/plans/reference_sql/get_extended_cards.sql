WITH lc AS (SELECT * FROM cards QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated DESC) = 1)
SELECT id, title, board_id, state, archived, condition, description, comments_count, owner, members, custom_fields
FROM lc WHERE id IN (SELECT card_id FROM selection)
