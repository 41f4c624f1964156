"""Compare each job that has an exact result with its reference SQL or row-by-row implementation."""

import pytest

from rollbook.jobs import JOBS, get_reference_sql
from tests.support import one_by_one
from tests.support.tables import assert_same_rows, load_all, run_sql


@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if get_reference_sql(job)]
)
def test_job_matches_reference_sql(spark, any_data, name):
    assert_same_rows(
        JOBS[name](spark, any_data), run_sql(any_data, get_reference_sql(JOBS[name]))
    )


@pytest.mark.parametrize("name", [name for name in JOBS if hasattr(one_by_one, name)])
def test_job_matches_row_by_row_reference(spark, any_data, name):
    expected = getattr(one_by_one, name)(load_all(any_data))
    assert_same_rows(JOBS[name](spark, any_data), expected)
