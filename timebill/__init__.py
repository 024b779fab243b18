"""Time tracking and billing over task-board exports, as Spark DataFrame jobs.

The package turns tracker card exports, logged time entries and invoice tables into
validated entries, per-card time summaries, priced invoices, reports and status
changes. Every job works on all boards, cards and invoices at once: an id that a
single-user tool would take as an argument is a key column here, and a click is a
row in a request table.

Layout:

* ``sources``   - declared schemas, readers and writers for every table.
* ``functions`` - column expressions (labels, money, tag names, input cleaning).
* ``operators`` - DataFrame-to-DataFrame transformations (cards, entries,
  selections, invoices, status changes, reports, checks).
* ``plans``     - jobs that chain operators and write their results, and the
  named queries that run them over a folder of tables.
* ``streaming`` - Structured Streaming jobs that keep summaries and statuses current.
"""

RATE_RUB_PER_HOUR = 850
