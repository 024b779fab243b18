SELECT id, title, created, updated FROM spaces
