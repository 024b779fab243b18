SELECT id, invoice_id, card_id, time_spent, coalesce(source_time_spent, 0)::BIGINT AS source_time_spent,
       coalesce(tracked_time_spent, 0)::BIGINT AS tracked_time_spent
FROM invoice_cards
