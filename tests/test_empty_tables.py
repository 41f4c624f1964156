"""Tests that every job handles empty input tables."""

import pytest

from rollbook.jobs import JOBS
from tests.support.tables import write_all_deliveries

# Jobs that report a fixed set of metrics. All other jobs return no rows for empty input.
FIXED_ROW_COUNTS = {
    "account_store_import": 3,
    "compare_report_layouts": 18,
    "consistency_report": 7,
    "full_setup_run": 13,
    "key_cardinality": 10,
    "key_cardinality_approx": 10,
    "key_layout_rebuild": 3,
    "single_account_updates": 3,
    "status_catalog_load": 2,
}


@pytest.fixture(scope="module")
def empty_data(tmp_path_factory):
    return write_all_deliveries(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_on_empty_tables(spark, empty_data, name):
    assert len(JOBS[name](spark, empty_data).collect()) == FIXED_ROW_COUNTS.get(name, 0)
