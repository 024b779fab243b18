WITH billing AS (SELECT DISTINCT l.card_id, i.id, i.status, i.created_at
                 FROM invoice_cards l JOIN invoices i ON i.id = l.invoice_id WHERE l.tracked_time_spent > 0),
pairs AS (SELECT e.id AS entry, b.* FROM time_entries e JOIN billing b ON b.card_id = e.card_id
          AND (e.created_at IS NULL OR b.created_at IS NULL OR e.created_at <= b.created_at)),
firsts AS (SELECT entry, id, status, count(*) OVER (PARTITION BY entry) AS times,
                  max(coalesce(status = 'paid', false)) OVER (PARTITION BY entry) AS paid
           FROM pairs QUALIFY row_number() OVER (PARTITION BY entry ORDER BY created_at NULLS LAST, id) = 1)
SELECT e.id, e.card_id, (e.hours::BIGINT * 60 + e.minutes)::BIGINT AS logged_minutes, coalesce(f.times, 0) AS times_billed,
       f.id AS first_invoice_id, f.status AS first_status, coalesce(f.paid, false) AS paid
FROM time_entries e LEFT JOIN firsts f ON f.entry = e.id
