WITH s AS (SELECT card_id, sum(hours * 60 + minutes)::BIGINT AS t FROM time_entries GROUP BY card_id),
l AS (SELECT l.* FROM invoice_cards l JOIN invoices i ON i.id = l.invoice_id
      WHERE NOT (l.source_time_spent IS NOT DISTINCT FROM 0 AND l.tracked_time_spent IS NOT DISTINCT FROM 0))
SELECT l.id, l.invoice_id, l.card_id, l.tracked_time_spent, coalesce(s.t, 0)::BIGINT AS current_tracked
FROM l LEFT JOIN s ON s.card_id = l.card_id
WHERE l.tracked_time_spent IS NULL OR l.tracked_time_spent <> coalesce(s.t, 0)
