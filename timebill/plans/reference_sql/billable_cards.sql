WITH lc AS (SELECT * FROM cards QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated DESC) = 1)
SELECT id, board_id, title FROM lc WHERE condition = 1 AND NOT coalesce(archived, false) AND state = 3
