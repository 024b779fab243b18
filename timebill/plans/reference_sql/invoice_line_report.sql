WITH l AS (SELECT l.*, case when json_valid(l.tags) and json_type(l.tags::JSON) = 'ARRAY' then
    list_transform(json_extract(l.tags::JSON, '$[*]'), lambda e:
      case when json_type(e) = 'VARCHAR' then json_extract_string(e, '$')
           when json_type(e) = 'OBJECT' and json_type(e, '$.name') = 'VARCHAR'
                and json_extract_string(e, '$.name') <> '' then json_extract_string(e, '$.name')
           else e::VARCHAR end)
  else []::VARCHAR[] end AS names, ((coalesce(l.time_spent, 0) * 850 + 30) // 60)::BIGINT AS amount
           FROM invoice_cards l JOIN invoices i ON i.id = l.invoice_id)
SELECT id, invoice_id, card_id, card_title, card_description,
       CASE WHEN len(names) = 0 THEN '—' ELSE array_to_string(names, ', ') END AS tags_label,
       CASE WHEN time_spent IS NULL OR time_spent = 0 THEN '—' WHEN time_spent // 60 = 0 THEN (time_spent % 60)::VARCHAR || 'm' WHEN time_spent % 60 = 0 THEN (time_spent // 60)::VARCHAR || 'h' ELSE (time_spent // 60)::VARCHAR || 'h ' || (time_spent % 60)::VARCHAR || 'm' END AS time_label,
       850::BIGINT AS rate, amount AS amount_rub,
       replace(format('{:,}', amount), ',', chr(160)) || chr(160) || '₽' AS amount_label,
       coalesce(strftime(timezone('UTC', created_at), '%d.%m.%Y'), '—') AS date_label
FROM l
