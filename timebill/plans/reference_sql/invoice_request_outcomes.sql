WITH lc AS (SELECT * FROM cards QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated DESC) = 1),
req AS (SELECT DISTINCT request_id, board_id FROM invoice_requests),
picked AS (SELECT DISTINCT request_id, card_id FROM selection),
fates AS (
  SELECT req.request_id, p.card_id,
         CASE WHEN lc.id IS NULL THEN 'unknown' WHEN lc.board_id <> req.board_id THEN 'other'
              WHEN lc.condition <> 1 OR coalesce(lc.archived, false) THEN 'archived'
              WHEN lc.state <> 3 THEN 'unfinished' ELSE 'billable' END AS fate
  FROM req JOIN picked p ON p.request_id = req.request_id LEFT JOIN lc ON lc.id = p.card_id),
counted AS (
  SELECT req.request_id, req.board_id, count(f.card_id) AS n, count(*) FILTER (fate = 'unknown') AS unknown_cards,
         count(*) FILTER (fate = 'other') AS other_board_cards, count(*) FILTER (fate = 'archived') AS archived_cards,
         count(*) FILTER (fate = 'unfinished') AS unfinished_cards, count(*) FILTER (fate = 'billable') AS billable_cards
  FROM req LEFT JOIN fates f ON f.request_id = req.request_id GROUP BY ALL)
SELECT request_id, board_id,
       CASE WHEN n = 0 THEN 'no_selection' WHEN board_id NOT IN (SELECT id FROM boards) THEN 'unknown_board'
            WHEN board_id NOT IN (SELECT b.id FROM boards b JOIN spaces s ON s.id = b.space_id) THEN 'unknown_space'
            WHEN billable_cards = 0 THEN 'no_billable_cards' ELSE 'invoice' END AS outcome,
       unknown_cards, other_board_cards, archived_cards, unfinished_cards, billable_cards
FROM counted
