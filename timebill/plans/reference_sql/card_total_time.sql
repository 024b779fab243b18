WITH lc AS (SELECT * FROM cards QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated DESC) = 1),
s AS (SELECT card_id, sum(hours * 60 + minutes)::BIGINT AS t FROM time_entries GROUP BY card_id)
SELECT id, coalesce(time_spent_sum, 0)::BIGINT AS source_minutes, coalesce(s.t, 0)::BIGINT AS tracked_minutes,
       (coalesce(time_spent_sum, 0) + coalesce(s.t, 0))::BIGINT AS total_minutes
FROM lc LEFT JOIN s ON s.card_id = lc.id
