WITH l AS (SELECT l.id, l.invoice_id, l.card_id, case when json_valid(l.tags) and json_type(l.tags::JSON) = 'ARRAY' then
    list_transform(json_extract(l.tags::JSON, '$[*]'), lambda e:
      case when json_type(e) = 'VARCHAR' then json_extract_string(e, '$')
           when json_type(e) = 'OBJECT' and json_type(e, '$.name') = 'VARCHAR'
                and json_extract_string(e, '$.name') <> '' then json_extract_string(e, '$.name')
           else e::VARCHAR end)
  else []::VARCHAR[] end AS names
           FROM invoice_cards l JOIN invoices i ON i.id = l.invoice_id),
occ AS (SELECT id, invoice_id, card_id,
               unnest(CASE WHEN len(names) = 0 THEN ['No Tags'] ELSE names END) AS tag,
               unnest(range(1, greatest(len(names), 1) + 1)) AS pos FROM l),
firsts AS (SELECT invoice_id, tag, min((card_id, id, pos)) AS k FROM occ GROUP BY invoice_id, tag)
SELECT invoice_id, tag, row_number() OVER (PARTITION BY invoice_id ORDER BY k)::INTEGER AS group_rank FROM firsts
