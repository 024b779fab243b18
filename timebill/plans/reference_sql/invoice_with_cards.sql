WITH nested AS (SELECT invoice_id, list(struct_pack(id := id, card_id := card_id, card_title := card_title,
                                                    card_description := card_description, time_spent := time_spent,
                                                    source_time_spent := source_time_spent,
                                                    tracked_time_spent := tracked_time_spent, tags := tags,
                                                    created_at := created_at, created_at_record := created_at_record)
                                        ORDER BY card_id, id) AS cards
                FROM invoice_cards GROUP BY invoice_id)
SELECT i.*, coalesce(n.cards, []) AS cards FROM invoices i LEFT JOIN nested n ON n.invoice_id = i.id
