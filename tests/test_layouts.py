"""Tests that storage layouts preserve all rows and enable data skipping."""

from pathlib import Path

import pytest

from rollbook.plans import access
from rollbook.plans.comparison import compare_report_layouts
from rollbook.plans.layouts import (
    session_layout_rebuild,
    status_layout_rebuild,
    surname_layout_rebuild,
)
from rollbook.plans.metrics import measure_query
from rollbook.reports.accounts import users_by_surname
from rollbook.sources.store import Store
from rollbook.sources.tables import CREDENTIALS, USERS
from tests.support.tables import assert_same_rows, collect_rows, user


@pytest.mark.parametrize(
    ("job", "table", "copy"),
    [
        (status_layout_rebuild, USERS, access.status_layout_name(USERS)),
        (status_layout_rebuild, CREDENTIALS, access.status_layout_name(CREDENTIALS)),
        (session_layout_rebuild, CREDENTIALS, access.CREDENTIALS_BY_LOGIN),
        (surname_layout_rebuild, USERS, access.USERS_BY_SURNAME),
    ],
)
def test_layout_preserves_all_rows_after_interrupted_rebuild(
    spark, odd_data, store_dir, stop_at_commit, job, table, copy
):
    job(spark, odd_data, store_dir)
    job(spark, odd_data, store_dir)
    stop_at_commit(1)
    with pytest.raises(OSError):
        job(spark, odd_data, store_dir)
    store = Store(spark, odd_data, store_dir)
    assert_same_rows(store.read(copy).select(*table.columns), store.read(table))


def test_status_filter_scans_only_matching_rows(spark, sample_data, store_dir):
    status_layout_rebuild(spark, sample_data, store_dir)
    baseline, optimized = (
        measure_query(access.read_by_status(store, USERS, "inactivo").filter("activo"))
        for store in (Store(spark, sample_data), Store(spark, sample_data, store_dir))
    )
    assert (
        optimized.rows_read
        == optimized.rows_returned
        == baseline.rows_returned
        < baseline.rows_read
    )


def test_layouts_reduce_rows_scanned_without_changing_report_row_counts(
    spark, sample_data
):
    runs = collect_rows(compare_report_layouts(spark, sample_data))
    metrics = {(run["report"], run["repetition"], run["layout"]): run for run in runs}
    assert len(metrics) == 3 * 3 * 2
    for (report, repetition, layout), run in metrics.items():
        baseline = metrics[report, repetition, "plain"]
        assert run["rows_returned"] == baseline["rows_returned"] > 0
        assert layout == "plain" or run["rows_read"] < 0.7 * baseline["rows_read"]


@pytest.mark.parametrize("surname", ["strauss", "STRAUß", "soler", "Søler"])
def test_surname_layout_matches_collation_equivalent_spellings(
    spark, delivered, store_dir, surname
):
    surnames = ["Strauß", "Strauss", "Soler", "SOLÉR", "Soler "]
    data_dir = delivered(
        usuario=[user(n, apellido=spelling) for n, spelling in enumerate(surnames)]
    )
    assert surname_layout_rebuild(spark, data_dir, store_dir).count() == 3
    assert users_by_surname(spark, data_dir, store_dir, surnames=[surname]).count() == 2


def test_skewed_surname_is_split_across_files(spark, delivered, store_dir):
    surname_layout_rebuild(spark, delivered(usuario=map(user, range(800))), store_dir)
    assert len(list(Path(store_dir, access.USERS_BY_SURNAME).rglob("*.parquet"))) == 16
