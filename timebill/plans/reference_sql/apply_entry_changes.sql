WITH RECURSIVE ch AS (SELECT * FROM entry_changes QUALIFY row_number() OVER (PARTITION BY seq ORDER BY changed_at) = 1),
steps AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq) AS k FROM ch),
touched AS (SELECT DISTINCT id FROM ch),
fold AS (
  SELECT t.id, 0::BIGINT AS k, e.id IS NOT NULL AS present, e.card_id, e.hours, e.minutes, e.description, e.date,
         e.created_at, e.updated_at
  FROM touched t LEFT JOIN time_entries e ON e.id = t.id
  UNION ALL
  SELECT f.id, f.k + 1,
         CASE WHEN x.ins_ok THEN true WHEN x.del_ok THEN false ELSE f.present END,
         CASE WHEN x.ins_ok THEN x.card_id ELSE f.card_id END,
         CASE WHEN x.ins_ok THEN x.hours WHEN x.upd_ok THEN x.mh ELSE f.hours END,
         CASE WHEN x.ins_ok THEN x.minutes WHEN x.upd_ok THEN x.mm ELSE f.minutes END,
         CASE WHEN x.ins_ok THEN x.description WHEN x.upd_ok THEN coalesce(x.description, f.description)
              ELSE f.description END,
         CASE WHEN x.ins_ok THEN x.date WHEN x.upd_ok THEN x.md ELSE f.date END,
         CASE WHEN x.ins_ok THEN x.changed_at ELSE f.created_at END,
         CASE WHEN x.ins_ok OR x.upd_ok THEN x.changed_at ELSE f.updated_at END
  FROM fold f
  JOIN LATERAL (
    SELECT s.*, coalesce(s.hours, f.hours) AS mh, coalesce(s.minutes, f.minutes) AS mm, coalesce(s.date, f.date) AS md,
           coalesce(s.op = 'insert' AND NOT f.present AND s.card_id IS NOT NULL AND s.date IS NOT NULL
                    AND s.hours BETWEEN 0 AND 23 AND s.minutes BETWEEN 0 AND 59 AND NOT (s.hours = 0 AND s.minutes = 0),
                    false) AS ins_ok,
           coalesce(s.op = 'update' AND f.present AND coalesce(s.date, f.date) IS NOT NULL
                    AND coalesce(s.hours, f.hours) BETWEEN 0 AND 23 AND coalesce(s.minutes, f.minutes) BETWEEN 0 AND 59
                    AND NOT (coalesce(s.hours, f.hours) = 0 AND coalesce(s.minutes, f.minutes) = 0), false) AS upd_ok,
           coalesce(s.op = 'delete' AND f.present, false) AS del_ok
    FROM steps s WHERE s.id = f.id AND s.k = f.k + 1) x ON true
),
final AS (SELECT * FROM fold QUALIFY row_number() OVER (PARTITION BY id ORDER BY k DESC) = 1),
next_entries AS (
  SELECT id, card_id, hours, minutes, description, date, created_at, updated_at FROM final WHERE present
  UNION ALL
  SELECT id, card_id, hours, minutes, description, date, created_at, updated_at FROM time_entries
  WHERE id NOT IN (SELECT id FROM touched))
SELECT * FROM next_entries
