SELECT id, invoice_id FROM invoice_cards
WHERE invoice_id NOT IN (SELECT invoice_id FROM invoice_deletions WHERE invoice_id IS NOT NULL)
