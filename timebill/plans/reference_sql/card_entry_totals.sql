WITH t AS (SELECT card_id, sum(hours * 60 + minutes)::BIGINT AS m FROM time_entries GROUP BY card_id)
SELECT card_id, m AS total_minutes_all, (m // 60)::BIGINT AS hours, (m % 60)::BIGINT AS minutes,
       CASE WHEN m = 0 THEN '0m' WHEN m // 60 = 0 THEN (m % 60)::VARCHAR || 'm'
            WHEN m % 60 = 0 THEN (m // 60)::VARCHAR || 'h'
            ELSE (m // 60)::VARCHAR || 'h ' || (m % 60)::VARCHAR || 'm' END AS label
FROM t
