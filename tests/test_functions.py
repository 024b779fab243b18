"""Hand-written cases for labels, money, tags and input cleaning."""

from timebill.functions import (
    card_state_label, cost_rub, currency_label, duration_label, entry_time_label, status_label,
    tag_names, tags_label, title_fallback, total_label,
)


def values(spark, rows, schema, expr):
    df = spark.createDataFrame([(r,) for r in rows], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_duration_labels(spark):
    got = values(spark, [None, 0, 45, 120, 125, 1500], "m bigint", duration_label("m"))
    assert got == ["—", "—", "45m", "2h", "2h 5m", "25h"]
    assert values(spark, [0, None, 135], "m bigint", total_label("m")) == ["0m", "0m", "2h 15m"]


def test_entry_time_label(spark):
    df = spark.createDataFrame([(0, 0), (1, 0), (0, 45), (1, 15)], "h int, m int")
    assert [r[0] for r in df.select(entry_time_label("h", "m")).collect()] == ["0m", "1h", "45m", "1h 15m"]


def test_cost_rounds_half_up_once(spark):
    got = values(spark, [0, 3, 60, 90, 69, None, 6], "m bigint", cost_rub("m"))
    # 69 minutes is 977.5 rubles exactly; two 3-minute lines summed first cost 85, not 43 + 43.
    assert got == [0, 43, 850, 1275, 978, 0, 85]


def test_currency_label(spark):
    got = values(spark, [0, 43, 1275, 1234567], "a bigint", currency_label("a"))
    nb = "\u00a0"
    assert got == [f"0{nb}₽", f"43{nb}₽", f"1{nb}275{nb}₽", f"1{nb}234{nb}567{nb}₽"]


def test_state_status_and_title_labels(spark):
    assert values(spark, [1, 2, 3, 4, None], "s int", card_state_label("s")) == [
        "Queued", "In Progress", "Done", "Unknown", "Unknown"]
    assert values(spark, ["draft", "sent", "paid", "void", None], "s string", status_label("s")) == [
        "Draft", "Sent", "Paid", "void", None]
    assert values(spark, ["", None, "B"], "t string", title_fallback("t", "Untitled Board")) == [
        "Untitled Board", "Untitled Board", "B"]


def test_tag_names_mixed_elements(spark):
    rows = ['[{"name":"b"},"a"]', "[]", '["a","a"]', '["No Tags"]', None, "not json", '{"name":"x"}',
            '[{"id":5},null,{"name":""},{"name":7},"  pad "]']
    got = values(spark, rows, "t string", tag_names("t"))
    assert got == [["b", "a"], [], ["a", "a"], ["No Tags"], [], [], [],
                   ['{"id":5}', "null", '{"name":""}', '{"name":7}', "  pad "]]
    assert values(spark, rows[:2], "t string", tags_label("t")) == ["b, a", "—"]
