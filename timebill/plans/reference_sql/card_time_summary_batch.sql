WITH asked AS (SELECT DISTINCT card_id FROM summary_requests WHERE card_id IS NOT NULL)
SELECT a.card_id, count(e.id) > 0 AS found, nullif(count(e.id), 0) AS entries_count, sum(e.hours)::BIGINT AS total_hours,
       sum(e.minutes)::BIGINT AS total_minutes, sum(e.hours * 60 + e.minutes)::BIGINT AS total_minutes_all, max(e.date) AS last_entry_date
FROM asked a LEFT JOIN time_entries e ON e.card_id = a.card_id GROUP BY a.card_id
