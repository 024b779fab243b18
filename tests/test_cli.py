"""The command line runner lists the queries and writes a query's result."""

import os
import tempfile

from timebill.__main__ import available, main


def test_lists_every_query(capsys):
    assert main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    assert "board_invoice_preview" in names and "stream_time_summary" in names
    assert set(names) == set(available())


def test_writes_a_query_result(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "preview")
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    assert main(["board_invoice_preview", base, out, "--master", "local[2]", "--shuffle-partitions", "4"]) == 0
    assert spark.read.parquet(out).count() > 0
