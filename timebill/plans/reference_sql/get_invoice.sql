WITH ids AS (SELECT DISTINCT invoice_id AS requested_id FROM status_changes)
SELECT ids.requested_id, i.id IS NOT NULL AS found, i.space_id, i.space_title, i.board_id, i.board_title, i.status,
       i.notes, i.created_at, i.updated_at
FROM ids LEFT JOIN invoices i ON i.id = ids.requested_id
