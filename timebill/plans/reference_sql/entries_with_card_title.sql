WITH lc AS (SELECT * FROM cards QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated DESC) = 1)
SELECT e.id, e.card_id, e.date,
       CASE WHEN lc.id IS NULL OR lc.title = '' THEN 'Unknown Card' ELSE lc.title END AS card_title
FROM time_entries e LEFT JOIN lc ON lc.id = e.card_id AND lc.condition = 1
