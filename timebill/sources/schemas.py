"""Declared schemas of every table the jobs read or write.

Tables are always read with these schemas, never inferred, so a file that lacks a
column (an older layout) reads it as null and a file with extra columns is pruned.
"""

from pyspark.sql.types import (
    ArrayType, BooleanType, DateType, IntegerType, LongType, StringType, StructField,
    StructType, TimestampType,
)


def _fields(*spec):
    return StructType([StructField(name, dtype, True) for name, dtype in spec])


USER = _fields(("id", LongType()), ("email", StringType()), ("full_name", StringType()),
               ("avatar_url", StringType()))

SPACES = _fields(("id", LongType()), ("title", StringType()), ("created", TimestampType()),
                 ("updated", TimestampType()))

BOARDS = _fields(
    ("id", LongType()), ("space_id", LongType()), ("title", StringType()), ("description", StringType()),
    ("created", TimestampType()), ("updated", TimestampType()), ("external_id", StringType()),
    ("default_card_type_id", LongType()), ("automove_cards", BooleanType()), ("columns", StringType()),
    ("lanes", StringType()),
)

CARDS = _fields(
    ("id", LongType()), ("title", StringType()), ("board_id", LongType()), ("column_id", LongType()),
    ("lane_id", LongType()), ("created", TimestampType()), ("updated", TimestampType()),
    ("state", IntegerType()), ("time_spent_sum", LongType()), ("tags", StringType()),
    ("assignees", ArrayType(USER)), ("archived", BooleanType()), ("condition", IntegerType()),
    ("description", StringType()), ("comments_count", IntegerType()), ("owner", USER),
    ("members", ArrayType(USER)), ("custom_fields", StringType()),
)

TIME_ENTRIES = _fields(
    ("id", StringType()), ("card_id", LongType()), ("hours", IntegerType()), ("minutes", IntegerType()),
    ("description", StringType()), ("date", DateType()), ("created_at", TimestampType()),
    ("updated_at", TimestampType()),
)

ENTRY_SUBMISSIONS = _fields(
    ("id", StringType()), ("card_id", LongType()), ("hours", StringType()), ("minutes", StringType()),
    ("description", StringType()), ("date", DateType()), ("submitted_at", TimestampType()),
)

ENTRY_CHANGES = _fields(
    ("seq", LongType()), ("op", StringType()), ("id", StringType()), ("card_id", LongType()),
    ("hours", IntegerType()), ("minutes", IntegerType()), ("description", StringType()),
    ("date", DateType()), ("changed_at", TimestampType()),
)

INVOICES = _fields(
    ("id", StringType()), ("space_id", LongType()), ("space_title", StringType()), ("board_id", LongType()),
    ("board_title", StringType()), ("total_time_spent", LongType()), ("total_cards", LongType()),
    ("status", StringType()), ("notes", StringType()), ("created_at", TimestampType()),
    ("updated_at", TimestampType()),
)

INVOICE_CARDS = _fields(
    ("id", StringType()), ("invoice_id", StringType()), ("card_id", LongType()), ("card_title", StringType()),
    ("card_description", StringType()), ("time_spent", LongType()), ("source_time_spent", LongType()),
    ("tracked_time_spent", LongType()), ("tags", StringType()), ("created_at", TimestampType()),
    ("created_at_record", TimestampType()),
)

STATUS_CHANGES = _fields(("seq", LongType()), ("invoice_id", StringType()), ("status", StringType()),
                         ("changed_at", TimestampType()))

INVOICE_DELETIONS = _fields(("seq", LongType()), ("invoice_id", StringType()), ("requested_at", TimestampType()))

INVOICE_REQUESTS = _fields(("request_id", StringType()), ("board_id", LongType()), ("notes", StringType()),
                           ("requested_at", TimestampType()))

SELECTION = _fields(("request_id", StringType()), ("board_id", LongType()), ("card_id", LongType()))

SELECTION_TOGGLES = _fields(("seq", LongType()), ("request_id", StringType()), ("board_id", LongType()),
                            ("card_id", LongType()), ("toggled_at", TimestampType()))

SUMMARY_REQUESTS = _fields(("seq", LongType()), ("card_id", LongType()), ("requested_at", TimestampType()))

POSTED_ROWS = _fields(("seq", LongType()), ("target", StringType()), ("body", StringType()), ("posted_at", TimestampType()))

TRACKER_PAGES = _fields(("page_id", LongType()), ("kind", StringType()), ("space_id", LongType()),
                        ("fetched_at", TimestampType()), ("body", StringType()))

CARD_COMMANDS = _fields(("card_id", LongType()), ("seq", LongType()), ("invoice_id", StringType()),
                        ("target_condition", IntegerType()))

TABLES = {
    "spaces": SPACES,
    "boards": BOARDS,
    "cards": CARDS,
    "time_entries": TIME_ENTRIES,
    "entry_submissions": ENTRY_SUBMISSIONS,
    "entry_changes": ENTRY_CHANGES,
    "invoices": INVOICES,
    "invoice_cards": INVOICE_CARDS,
    "status_changes": STATUS_CHANGES,
    "invoice_deletions": INVOICE_DELETIONS,
    "invoice_requests": INVOICE_REQUESTS,
    "selection": SELECTION,
    "selection_toggles": SELECTION_TOGGLES,
    "summary_requests": SUMMARY_REQUESTS,
    "posted_rows": POSTED_ROWS,
    "tracker_pages": TRACKER_PAGES,
    "card_commands": CARD_COMMANDS,
}

# Columns that must not be null.
REQUIRED = {
    "invoices": ["id", "space_id", "board_id"],
    "invoice_cards": ["id", "invoice_id", "card_id", "card_title"],
    "time_entries": ["id", "card_id", "hours", "minutes", "date"],
    "spaces": ["id", "title", "created", "updated"],
    "boards": ["id", "space_id", "title", "created", "updated"],
    "cards": ["id", "title", "board_id", "column_id", "created", "updated", "state", "condition"],
}

# Columns that hold JSON text.
JSON_COLUMNS = {"invoice_cards": ["tags"], "boards": ["columns", "lanes"], "cards": ["tags", "custom_fields"]}
