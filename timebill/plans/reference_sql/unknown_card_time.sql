SELECT card_id, count(*)::BIGINT AS entries_count, sum(hours * 60 + minutes)::BIGINT AS total_minutes_all,
       max(date) AS last_entry_date
FROM time_entries WHERE card_id NOT IN (SELECT id FROM cards) GROUP BY card_id
