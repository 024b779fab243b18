WITH ch AS (SELECT * FROM entry_changes QUALIFY row_number() OVER (PARTITION BY seq ORDER BY changed_at) = 1),
p AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq) AS n FROM ch WHERE op = 'update'),
m AS (SELECT p.seq, p.id, p.n, e.id AS eid, coalesce(p.hours, e.hours) AS h, coalesce(p.minutes, e.minutes) AS mi
      FROM p LEFT JOIN time_entries e ON e.id = p.id),
r AS (SELECT seq, id, CASE WHEN eid IS NULL THEN 'unknown_id' WHEN n > 1 THEN 'later_patch'
                           WHEN h < 0 OR h > 23 OR mi < 0 OR mi > 59 OR (h = 0 AND mi = 0) THEN 'invalid' END AS reason
      FROM m)
SELECT seq, id, reason IS NULL AS accepted, reason FROM r
