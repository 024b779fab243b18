WITH d AS (SELECT DISTINCT * FROM entry_submissions),
x AS (SELECT *, regexp_extract(hours, '^[\s\x{0B}\p{Z}\x{FEFF}]*([+-]?[0-9]+)', 1) AS hd,
             regexp_extract(minutes, '^[\s\x{0B}\p{Z}\x{FEFF}]*([+-]?[0-9]+)', 1) AS md FROM d),
n AS (SELECT id, card_id, hours, minutes, description AS description_raw, date, submitted_at,
             CASE WHEN hours IS NULL OR hd = '' THEN 0 ELSE TRY_CAST(hd AS BIGINT) END AS hours_value,
             CASE WHEN minutes IS NULL OR md = '' THEN 0 ELSE TRY_CAST(md AS BIGINT) END AS minutes_value,
             nullif(regexp_replace(description, '^[\s\x{0B}\p{Z}\x{FEFF}]+|[\s\x{0B}\p{Z}\x{FEFF}]+$', '', 'g'), '') AS description
      FROM x),
v AS (SELECT *, list_filter([
          CASE WHEN hours_value IS NULL OR hours_value < 0 OR hours_value > 23 THEN 'hours' END,
          CASE WHEN minutes_value IS NULL OR minutes_value < 0 OR minutes_value > 59 THEN 'minutes' END,
          CASE WHEN hours_value = 0 AND minutes_value = 0 THEN 'time' END,
          CASE WHEN date IS NULL THEN 'date' END], lambda e: e IS NOT NULL) AS rule_errors
      FROM n),
per_id AS (SELECT id, count(*) AS versions FROM v GROUP BY id),
r AS (SELECT v.*, per_id.versions, v.id IN (SELECT id FROM time_entries) AS known FROM v JOIN per_id USING (id)),
e AS (SELECT id,
             CASE WHEN versions > 1 THEN NULL ELSE card_id END AS card_id,
             CASE WHEN versions > 1 THEN NULL ELSE hours_value END AS hours_value,
             CASE WHEN versions > 1 THEN NULL ELSE minutes_value END AS minutes_value,
             CASE WHEN versions > 1 THEN NULL ELSE description END AS description,
             CASE WHEN versions > 1 THEN NULL ELSE date END AS date,
             CASE WHEN versions > 1 THEN ['duplicate']
                  ELSE list_concat(rule_errors, CASE WHEN known THEN ['exists'] ELSE []::VARCHAR[] END) END AS errors
      FROM r),
accepted AS (SELECT DISTINCT id, hours_value, minutes_value, date FROM e WHERE len(errors) = 0),
lc AS (SELECT * FROM cards QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated DESC) = 1),
picked AS (SELECT DISTINCT s.request_id, s.card_id FROM selection s
           JOIN lc ON lc.id = s.card_id AND lc.board_id = s.board_id AND lc.condition = 1),
clock AS (SELECT TIMESTAMPTZ '2026-03-01 00:00:00+00' AS now),
requests AS (SELECT DISTINCT request_id FROM invoice_requests),
filled AS (
  SELECT 'invoices' AS target, request_id AS id, 0 AS total_time_spent, 0 AS total_cards, 'draft' AS status,
         now AS created_at, now AS updated_at FROM requests, clock
  UNION ALL BY NAME
  SELECT 'invoice_cards' AS target, request_id || ':' || card_id AS id, 0 AS time_spent, 0 AS source_time_spent, 0 AS tracked_time_spent,
         '[]' AS tags, now AS created_at_record FROM picked, clock
  UNION ALL BY NAME
  SELECT 'time_entries' AS target, id, hours_value AS hours, minutes_value AS minutes, date, now AS created_at, now AS updated_at
  FROM accepted, clock)
SELECT target, id, total_time_spent, total_cards, status, created_at, updated_at, time_spent, source_time_spent, tracked_time_spent,
       tags, created_at_record, hours, minutes, date
FROM filled
