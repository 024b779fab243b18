WITH l AS (SELECT l.id, l.invoice_id, l.card_id, l.time_spent, case when json_valid(l.tags) and json_type(l.tags::JSON) = 'ARRAY' then
    list_transform(json_extract(l.tags::JSON, '$[*]'), lambda e:
      case when json_type(e) = 'VARCHAR' then json_extract_string(e, '$')
           when json_type(e) = 'OBJECT' and json_type(e, '$.name') = 'VARCHAR'
                and json_extract_string(e, '$.name') <> '' then json_extract_string(e, '$.name')
           else e::VARCHAR end)
  else []::VARCHAR[] end AS names
           FROM invoice_cards l JOIN invoices i ON i.id = l.invoice_id),
occ AS (SELECT time_spent, unnest(CASE WHEN len(names) = 0 THEN ['No Tags'] ELSE names END) AS tag FROM l)
SELECT tag, count(*)::BIGINT AS line_count, sum(coalesce(time_spent, 0))::BIGINT AS billed_minutes
FROM occ GROUP BY tag
