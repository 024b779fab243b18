"""Each query with reference SQL returns the same rows as that SQL run by DuckDB."""

import pytest

from timebill.plans import queries as q
from timebill.streaming import queries as sq
from timebill.plans import reference_sql

from .compare import assert_same

NAMES = sorted(reference_sql.all_sql())


def query(name):
    return getattr(q, name, None) or getattr(sq, name)


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, sf001, name):
    assert_same(query(name)(spark, sf001), sf001, reference_sql.load(name))


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    assert_same(query(name)(spark, odd_dir), odd_dir, reference_sql.load(name))
