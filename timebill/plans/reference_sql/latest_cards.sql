SELECT id, title, board_id, column_id, lane_id, created, updated, state, time_spent_sum, tags, assignees, archived,
       condition, description, comments_count, owner, members, custom_fields
FROM cards QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated DESC) = 1
