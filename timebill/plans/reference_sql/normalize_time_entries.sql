WITH d AS (SELECT DISTINCT * FROM entry_submissions),
x AS (SELECT *, regexp_extract(hours, '^[\s\x{0B}\p{Z}\x{FEFF}]*([+-]?[0-9]+)', 1) AS hd,
             regexp_extract(minutes, '^[\s\x{0B}\p{Z}\x{FEFF}]*([+-]?[0-9]+)', 1) AS md FROM d)
SELECT id, card_id, hours, minutes, description AS description_raw, date, submitted_at,
       CASE WHEN hours IS NULL OR hd = '' THEN 0 ELSE TRY_CAST(hd AS BIGINT) END AS hours_value,
       CASE WHEN minutes IS NULL OR md = '' THEN 0 ELSE TRY_CAST(md AS BIGINT) END AS minutes_value,
       nullif(regexp_replace(description, '^[\s\x{0B}\p{Z}\x{FEFF}]+|[\s\x{0B}\p{Z}\x{FEFF}]+$', '', 'g'), '') AS description
FROM x
