"""Check that every query with an exact result matches its reference SQL."""

import pytest

from cityflow.plans.catalog import get_all_queries, has_sql, render_sql
from tests.support import assert_same_rows, run_sql

QUERIES = {name: query for name, query in get_all_queries().items() if has_sql(name)}

# The daily pipeline's result does not depend on the models it compares; the learning tests run all six.
OPTIONS = {"env_daily_run": {"candidates": ["ridge"]}}


@pytest.mark.parametrize("tables", ["odd_dir", "medium_dir"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    expected = run_sql(render_sql(name), data_dir)
    assert expected.num_rows > 0
    assert_same_rows(QUERIES[name](spark, data_dir, **OPTIONS.get(name, {})), expected)
