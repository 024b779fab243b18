SELECT id, card_id, row_number() OVER (PARTITION BY card_id ORDER BY date DESC, id ASC)::INTEGER AS rank,
       hours, minutes,
       CASE WHEN hours = 0 AND minutes = 0 THEN '0m' WHEN hours = 0 THEN minutes::VARCHAR || 'm'
            WHEN minutes = 0 THEN hours::VARCHAR || 'h'
            ELSE hours::VARCHAR || 'h ' || minutes::VARCHAR || 'm' END AS time_label,
       strftime(date, '%d.%m.%Y') AS date_label, description
FROM time_entries
