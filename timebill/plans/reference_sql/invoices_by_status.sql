SELECT id, status, board_id, created_at FROM invoices WHERE status IN ('draft', 'sent')
