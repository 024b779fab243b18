WITH lc AS (SELECT * FROM cards QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated DESC) = 1),
s AS (SELECT card_id, sum(hours * 60 + minutes)::BIGINT AS t FROM time_entries GROUP BY card_id),
agg AS (
  SELECT board_id, sum(coalesce(time_spent_sum, 0))::BIGINT AS source_minutes,
         sum(coalesce(s.t, 0))::BIGINT AS tracked_minutes,
         sum(coalesce(time_spent_sum, 0) + coalesce(s.t, 0))::BIGINT AS total_minutes
  FROM lc LEFT JOIN s ON s.card_id = lc.id
  WHERE condition = 1 AND NOT coalesce(archived, false)
  GROUP BY board_id)
SELECT board_id, source_minutes, tracked_minutes, total_minutes,
       CASE WHEN total_minutes = 0 THEN '0m'
            WHEN total_minutes // 60 = 0 THEN (total_minutes % 60)::VARCHAR || 'm'
            WHEN total_minutes % 60 = 0 THEN (total_minutes // 60)::VARCHAR || 'h'
            ELSE (total_minutes // 60)::VARCHAR || 'h ' || (total_minutes % 60)::VARCHAR || 'm' END AS total_label,
       source_minutes > 0 AND tracked_minutes > 0 AS both_sources
FROM agg
