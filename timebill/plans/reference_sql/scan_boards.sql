SELECT id, space_id, title, description, created, updated FROM boards WHERE space_id = 1008
