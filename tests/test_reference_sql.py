"""Every query with reference SQL returns the same bag of rows as DuckDB running
that SQL over the same tables (and, where ordered, the same order)."""

import pytest

from aerograph import jobs
from aerograph.plans.sql import available, reference_sql
from tests.helpers import assert_same_bag, duck_query

ORDERED = {"elevation_lists", "elevation_averages"}


@pytest.mark.parametrize("name", available())
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, name, which):
    tables_dir = request.getfixturevalue(which)
    df = getattr(jobs, name)(spark, tables_dir)
    rows = df.collect()
    cols, expected = duck_query(tables_dir, reference_sql(name))
    assert df.columns == cols
    assert_same_bag(rows, expected)
    if name in ORDERED:
        assert [tuple(r)[:3] for r in rows] == [tuple(r)[:3] for r in expected]
