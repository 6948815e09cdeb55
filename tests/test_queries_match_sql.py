"""Compare each catalog query's result with its reference SQL."""

import pytest

from junctionflow.plans.catalog import all_queries, all_sql
from tests.support import (
    NON_DEFAULT_SPARK_CONF,
    assert_same_rows,
    run_sql,
    running_ahead,
    create_isolated_session,
)

QUERIES, SQL = all_queries(), all_sql()


@pytest.fixture(scope="module")
def on_sample(request, spark, sample_dir):
    with running_ahead(
        request, lambda name: QUERIES[name](spark, sample_dir).toArrow()
    ) as futures:
        yield futures


@pytest.fixture(scope="module")
def on_awkward(request, spark, awkward_dir):
    session = create_isolated_session(spark, NON_DEFAULT_SPARK_CONF)
    with running_ahead(
        request, lambda name: QUERIES[name](session, awkward_dir).toArrow()
    ) as futures:
        yield futures


@pytest.fixture(scope="module")
def on_empty(request, spark, empty_dir):
    with running_ahead(
        request, lambda name: QUERIES[name](spark, empty_dir).toArrow()
    ) as futures:
        yield futures


@pytest.mark.parametrize("case", SQL)
def test_matches_sql_on_sample_tables(on_sample, sample_dir, case):
    assert_same_rows(on_sample[case].result(), run_sql(sample_dir, SQL[case]))


@pytest.mark.parametrize("case", SQL)
def test_matches_sql_on_edge_case_tables(on_awkward, awkward_dir, case):
    expected = run_sql(awkward_dir, SQL[case])
    assert expected.num_rows > 0
    assert_same_rows(on_awkward[case].result(), expected)


@pytest.mark.parametrize("case", QUERIES)
def test_handles_empty_tables(on_empty, empty_dir, case):
    result = on_empty[case].result()
    if case in SQL:
        assert_same_rows(result, run_sql(empty_dir, SQL[case]))
    else:
        assert result.num_rows == 0
