"""The lines of invoice documents against documents put together one invoice at a time."""

import os

import pytest

from timebill.plans import jobs, reference_sql
from timebill.sources import Tables

from .compare import duck

HEADING = "Card ID | Title | Time Spent | Rate | Amount"


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_lines_of_every_document(spark, request, folder, tmp_path):
    base = request.getfixturevalue(folder)
    t = Tables(spark, base)
    got = {}
    for row in jobs.write_invoice_documents(spark, t.invoices, t.invoice_cards, str(tmp_path / "out")).orderBy("line_no").collect():
        got.setdefault(row.invoice_id, []).append((row.line_no, row.text))

    def table(name):
        columns, rows = duck(base, reference_sql.load(name))
        return [dict(zip(columns, row)) for row in rows]

    updated = dict(duck(base, "SELECT id, coalesce(strftime(timezone('UTC', updated_at), '%d.%m.%Y'), '—') FROM invoices")[1])
    lines = {}
    for line in sorted(table("invoice_line_report"), key=lambda r: (r["card_id"], r["id"])):
        lines.setdefault(line["invoice_id"], []).append(line)
    rate = "850 ₽/h"
    for head in table("invoice_header_report"):
        own, groups = lines.get(head["id"], []), {}
        text = [head["board_label"], head["space_label"], f"Total Cards: {'' if head['total_cards'] is None else head['total_cards']}",
                f"Total Time: {head['time_label']}", f"Hourly Rate: {rate}", f"Total Amount: {head['amount_label']}",
                f"Created: {head['created_label']}", f"Updated: {updated[head['id']]}"]
        text += [f"Notes: {head['notes']}"] if head["notes"] else []
        text += [f"Cards ({len(own)})"]
        for line in own:
            for tag in tags_of(line):
                groups.setdefault(tag, []).append(line)
        for tag, members in groups.items():
            text += [f"{tag} ({len(members)})", HEADING]
            for line in members:
                text.append(f"{line['card_id']} | {line['card_title']} | {line['time_label']} | {rate} | {line['amount_label']}")
                text += [line["card_description"]] if line["card_description"] else []
        assert got.pop(head["id"]) == list(enumerate(text, 1))
        written = tmp_path / "out" / "documents" / f"invoice_id={head['id']}"
        files = [f for f in os.listdir(written) if f.endswith(".txt")]
        assert len(files) == 1 and (written / files[0]).read_text() == "".join(x + "\n" for x in text)
    assert not got


def tags_of(line):
    return ["No Tags"] if line["tags_label"] == "—" else line["tags_label"].split(", ")
