WITH lc AS (SELECT * FROM cards QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated DESC) = 1),
s AS (SELECT card_id, sum(hours * 60 + minutes)::BIGINT AS t FROM time_entries GROUP BY card_id),
sel AS (SELECT DISTINCT request_id, board_id, card_id FROM selection)
SELECT sel.request_id, count(*)::BIGINT AS cards, sum(coalesce(lc.time_spent_sum, 0))::BIGINT AS source_minutes,
       sum(coalesce(s.t, 0))::BIGINT AS tracked_minutes,
       sum(coalesce(lc.time_spent_sum, 0) + coalesce(s.t, 0))::BIGINT AS total_minutes
FROM sel JOIN lc ON lc.id = sel.card_id AND lc.board_id = sel.board_id AND lc.condition = 1
LEFT JOIN s ON s.card_id = sel.card_id
GROUP BY sel.request_id
