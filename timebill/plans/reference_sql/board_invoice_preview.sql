WITH lc AS (SELECT * FROM cards QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated DESC) = 1),
bill AS (SELECT * FROM lc WHERE condition = 1 AND NOT coalesce(archived, false) AND state = 3),
s AS (SELECT card_id, sum(hours * 60 + minutes)::BIGINT AS t FROM time_entries GROUP BY card_id),
pb AS (SELECT board_id, count(*)::BIGINT AS total_cards,
              sum(coalesce(time_spent_sum, 0) + coalesce(s.t, 0))::BIGINT AS total_time_spent
       FROM bill LEFT JOIN s ON s.card_id = bill.id GROUP BY board_id)
SELECT pb.board_id, sp.title AS space_title, b.title AS board_title, pb.total_cards, pb.total_time_spent,
       ((pb.total_time_spent * 850 + 30) // 60)::BIGINT AS amount_rub
FROM pb JOIN boards b ON b.id = pb.board_id JOIN spaces sp ON sp.id = b.space_id
