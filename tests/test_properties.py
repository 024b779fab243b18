"""Laws: toggling twice restores a selection; every submission is accepted or rejected exactly once;
input cleaning agrees with a plain-Python reading of the same rule on generated text."""

import os
import re

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from timebill.operators import entries as entry_ops
from timebill.operators import selection as sel_ops
from timebill.sources import Tables

from .compare import rows_of

# Whitespace as String.prototype.trim sees it: ASCII, Unicode space separators, line/paragraph separators, BOM.
JS_SPACE = ("\t\n\x0b\x0c\r \u00a0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B))
            + "\u2028\u2029\u202f\u205f\u3000\ufeff")


def parse_int_reference(text):
    if text is None:
        return 0
    m = re.match("[" + JS_SPACE + "]*([+-]?[0-9]+)", text)
    if not m:
        return 0
    value = int(m.group(1))
    return value if -2**63 <= value < 2**63 else None


def trim_reference(text):
    if text is None:
        return None
    out = text.strip(JS_SPACE)
    return out or None


def test_toggling_twice_restores_the_selection(spark):
    t = Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    once = sel_ops.toggle_selection(t.selection, t.selection_toggles, t.cards)
    twice = sel_ops.toggle_selection(once, t.selection_toggles, t.cards)
    assert rows_of(twice) == rows_of(t.selection.select("request_id", "card_id").distinct())


def test_submissions_split_into_accepted_and_rejected(spark):
    t = Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))
    checked = entry_ops.validate_submissions(t.entry_submissions)
    total = t.entry_submissions.distinct().count()
    assert checked.where("accepted").count() + checked.where("not accepted").count() == total
    assert checked.where(F.col("accepted") != (F.size("errors") == 0)).count() == 0


FIELD = st.one_of(st.none(), st.text(alphabet=st.sampled_from(list("0123456789+-.eE ,xh٣−") + list(JS_SPACE)),
                                     max_size=12), st.integers(-10**20, 10**20).map(str))
