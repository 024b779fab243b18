SELECT 'invoices' AS table_name, id AS row_id, 'duplicate_id' AS rule, NULL::VARCHAR AS column_name FROM invoices WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'invoice_cards', id, 'duplicate_id', NULL FROM invoice_cards WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'time_entries', id, 'duplicate_id', NULL FROM time_entries WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'invoices', id, 'required_null', 'id' FROM invoices WHERE id IS NULL
UNION ALL SELECT 'invoices', id, 'required_null', 'space_id' FROM invoices WHERE space_id IS NULL
UNION ALL SELECT 'invoices', id, 'required_null', 'board_id' FROM invoices WHERE board_id IS NULL
UNION ALL SELECT 'invoice_cards', id, 'required_null', 'id' FROM invoice_cards WHERE id IS NULL
UNION ALL SELECT 'invoice_cards', id, 'required_null', 'invoice_id' FROM invoice_cards WHERE invoice_id IS NULL
UNION ALL SELECT 'invoice_cards', id, 'required_null', 'card_id' FROM invoice_cards WHERE card_id IS NULL
UNION ALL SELECT 'invoice_cards', id, 'required_null', 'card_title' FROM invoice_cards WHERE card_title IS NULL
UNION ALL SELECT 'time_entries', id, 'required_null', 'id' FROM time_entries WHERE id IS NULL
UNION ALL SELECT 'time_entries', id, 'required_null', 'card_id' FROM time_entries WHERE card_id IS NULL
UNION ALL SELECT 'time_entries', id, 'required_null', 'hours' FROM time_entries WHERE hours IS NULL
UNION ALL SELECT 'time_entries', id, 'required_null', 'minutes' FROM time_entries WHERE minutes IS NULL
UNION ALL SELECT 'time_entries', id, 'required_null', 'date' FROM time_entries WHERE date IS NULL
UNION ALL SELECT 'invoices', id, 'bad_status', NULL FROM invoices WHERE status IS NOT NULL AND status NOT IN ('draft', 'sent', 'paid')
UNION ALL SELECT 'invoice_cards', l.id, 'orphan_line', NULL FROM invoice_cards l WHERE NOT EXISTS (SELECT 1 FROM invoices i WHERE i.id = l.invoice_id)
UNION ALL SELECT 'time_entries', id, 'bad_hours', NULL FROM time_entries WHERE hours < 0 OR hours > 23
UNION ALL SELECT 'time_entries', id, 'bad_minutes', NULL FROM time_entries WHERE minutes < 0 OR minutes > 59
UNION ALL SELECT 'time_entries', id, 'zero_time', NULL FROM time_entries WHERE hours = 0 AND minutes = 0
