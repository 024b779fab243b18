"""Plan checks: no Python UDFs, no cartesian products, scans pruned."""

import pytest

from timebill.plans import queries as q

STREAMS_AND_JOBS = {"ingest_time_entries", "update_time_entries", "delete_time_entries", "apply_entry_changes",
                    "create_invoices", "export_invoice_documents", "migrate_invoice_cards", "delete_invoices",
                    "settle_status_changes", "settle_invoice_deletions", "nightly_billing_run", "store_posted_rows",
                    "import_tracker_pages", "invoice_documents_layout"}
NAMES = sorted(n for n in dir(q) if not n.startswith("_") and callable(getattr(q, n))
               and getattr(getattr(q, n), "__module__", "") == q.__name__ and n not in STREAMS_AND_JOBS)


@pytest.mark.parametrize("name", NAMES)
def test_plan_stays_in_the_jvm(spark, sf001, name):
    df = getattr(q, name)(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "PythonEval" not in plan and "MapInPandas" not in plan and "FlatMapGroupsInPandas" not in plan


def test_card_scan_reads_only_needed_columns(spark, sf001):
    plan = q.visible_cards(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "assignees" not in plan and "custom_fields" not in plan


def test_card_summary_pushes_its_filter_to_the_scan(spark, sf001):
    plan = q.card_time_summary(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(card_id), EqualTo(card_id," in plan


def test_library_avoids_slow_or_unsafe_calls():
    import pathlib

    import timebill

    root = pathlib.Path(timebill.__file__).parent
    source = "\n".join(p.read_text() for p in root.rglob("*.py"))
    for banned in ("localCheckpoint", ".rdd", "@udf", "F.udf(", "pandas_udf", 'mode("overwrite")'):
        assert banned not in source, banned
