WITH req AS (SELECT * FROM invoice_requests QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY requested_at) = 1)
SELECT req.request_id, req.board_id, b.title AS board_title, b.space_id, s.title AS space_title
FROM req JOIN boards b ON b.id = req.board_id JOIN spaces s ON s.id = b.space_id
