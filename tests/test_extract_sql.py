"""Jobs that plain SQL can state agree with their expected-result SQL over the test tables."""

from __future__ import annotations

import pytest

from memberlink.plans import jobs
from memberlink.plans.oracle import oracle_queries
from tests.conftest import table_folders
from tests.duck import assert_same_rows, connect

QUERIES = oracle_queries()


def test_every_sql_file_names_a_job():
    assert QUERIES, "no expected-result SQL found"
    for name in QUERIES:
        assert callable(getattr(jobs, name, None)), name


@pytest.mark.parametrize("root", table_folders())
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_job_matches_sql(spark, root, name):
    df = getattr(jobs, name)(spark, root)
    assert_same_rows(df, connect(root), QUERIES[name])
