"""Jobs that write tables, and the named queries that run over a folder of tables."""
