WITH lc AS (SELECT * FROM cards QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated DESC) = 1)
SELECT id, title, board_id, column_id, lane_id, created, updated, state, time_spent_sum, tags, assignees, archived
FROM lc WHERE condition = 1
