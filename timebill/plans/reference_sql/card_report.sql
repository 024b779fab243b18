WITH lc AS (SELECT * FROM cards QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated DESC) = 1),
s AS (SELECT card_id, sum(hours * 60 + minutes)::BIGINT AS t FROM time_entries GROUP BY card_id),
v AS (SELECT lc.*, coalesce(lc.time_spent_sum, 0)::BIGINT AS src, coalesce(s.t, 0)::BIGINT AS trk,
             case when json_valid(lc.tags) and json_type(lc.tags::JSON) = 'ARRAY' then
    list_transform(json_extract(lc.tags::JSON, '$[*]'), lambda e:
      case when json_type(e) = 'VARCHAR' then json_extract_string(e, '$')
           when json_type(e) = 'OBJECT' and json_type(e, '$.name') = 'VARCHAR'
                and json_extract_string(e, '$.name') <> '' then json_extract_string(e, '$.name')
           else e::VARCHAR end)
  else []::VARCHAR[] end AS names
      FROM lc LEFT JOIN s ON s.card_id = lc.id
      WHERE lc.condition = 1 AND NOT coalesce(lc.archived, false))
SELECT id, board_id, title,
       CASE WHEN len(names) = 0 THEN '—' ELSE array_to_string(names, ', ') END AS tags_label,
       CASE WHEN (src + trk) IS NULL OR (src + trk) = 0 THEN '—' WHEN (src + trk) // 60 = 0 THEN ((src + trk) % 60)::VARCHAR || 'm' WHEN (src + trk) % 60 = 0 THEN ((src + trk) // 60)::VARCHAR || 'h' ELSE ((src + trk) // 60)::VARCHAR || 'h ' || ((src + trk) % 60)::VARCHAR || 'm' END AS time_label,
       src > 0 AND trk > 0 AS both_sources,
       CASE WHEN trk = 0 THEN NULL ELSE 'Tracker: ' || CASE WHEN src IS NULL OR src = 0 THEN '—' WHEN src // 60 = 0 THEN (src % 60)::VARCHAR || 'm' WHEN src % 60 = 0 THEN (src // 60)::VARCHAR || 'h' ELSE (src // 60)::VARCHAR || 'h ' || (src % 60)::VARCHAR || 'm' END || ', Tracked: ' || CASE WHEN trk IS NULL OR trk = 0 THEN '—' WHEN trk // 60 = 0 THEN (trk % 60)::VARCHAR || 'm' WHEN trk % 60 = 0 THEN (trk // 60)::VARCHAR || 'h' ELSE (trk // 60)::VARCHAR || 'h ' || (trk % 60)::VARCHAR || 'm' END END AS breakdown,
       CASE state WHEN 1 THEN 'Queued' WHEN 2 THEN 'In Progress' WHEN 3 THEN 'Done' ELSE 'Unknown' END AS state_label,
       strftime(timezone('UTC', created), '%d.%m.%Y') AS created_label,
       state = 3 AS selectable, trk > 0 AS has_tracked
FROM v
