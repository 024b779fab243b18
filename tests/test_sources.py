"""Tables read with their declared schemas; tracker exports survive a JSON round trip."""

import os
import tempfile

from timebill.plans import queries
from timebill.sources import Tables, read_json_table, read_table, schemas, write_json_table

from .compare import rows_of


def test_declared_schemas(spark, sf001):
    t = Tables(spark, sf001)
    for name, schema in schemas.TABLES.items():
        if name != "card_commands":  # written by the library, not part of the given tables
            assert t.read(name).schema == schema, name


def test_written_card_commands_have_their_declared_columns(spark, sf001):
    written = {f.name: f.dataType for f in queries.card_commands(spark, sf001).schema}
    assert {f.name: f.dataType for f in schemas.CARD_COMMANDS}.items() <= written.items()


def test_card_export_round_trips_through_json(spark, sf001):
    cards = Tables(spark, sf001).cards
    out = os.path.join(tempfile.mkdtemp(prefix="json-"), "cards")
    write_json_table(cards, out)
    back = read_json_table(spark, out, "cards")
    assert back.schema == schemas.CARDS
    assert rows_of(back) == rows_of(cards)


def test_older_layout_reads_missing_columns_as_null(spark):
    # A lines file in an older layout, made up for the test.
    out = os.path.join(tempfile.mkdtemp(prefix="old-"), "invoice_cards")
    spark.createDataFrame([("l1", "i1", 7, "Card", 90)],
                          "id string, invoice_id string, card_id bigint, card_title string, time_spent bigint"
                          ).write.parquet(out)
    row = read_table(spark, out, "invoice_cards").collect()[0]
    assert row["source_time_spent"] is None and row["time_spent"] == 90
