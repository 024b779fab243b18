SELECT id, card_id FROM time_entries
WHERE id IN (SELECT id FROM entry_changes WHERE op = 'delete')
