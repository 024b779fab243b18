SELECT id, row_number() OVER (ORDER BY created_at DESC NULLS FIRST, id ASC)::BIGINT AS rank, created_at, status
FROM invoices
