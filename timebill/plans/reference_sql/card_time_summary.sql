SELECT card_id, count(*)::BIGINT AS entries_count, sum(hours)::BIGINT AS total_hours,
       sum(minutes)::BIGINT AS total_minutes, sum(hours * 60 + minutes)::BIGINT AS total_minutes_all,
       max(date) AS last_entry_date
FROM time_entries WHERE card_id = 20000001 GROUP BY card_id
