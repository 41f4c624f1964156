"""Benchmark reports with and without optimized layouts."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.plans.layouts import write_login_layout, write_surname_layout
from rollbook.plans.metrics import measure_query
from rollbook.reports.accounts import users_by_surname
from rollbook.reports.logins import session_status_counts, sessions_between
from rollbook.sources.literals import literal_rows
from rollbook.sources.store import Store

_REPORTS = (sessions_between, session_status_counts, users_by_surname)


def compare_report_layouts(
    spark: SparkSession, data_dir: str, *, repetitions: int = 3
) -> DataFrame:
    """Benchmark the login and surname reports on the source tables and on optimized copies.

    Returns one row per report, layout and repetition, with the elapsed time and the number of rows
    read and returned. The layouts alternate so that warm caches don't favor either one. The copies
    are written to a temporary store.
    """
    temp_store = Store(spark, data_dir)
    with temp_store.commit("compare_report_layouts") as draft:
        write_login_layout(draft)
        write_surname_layout(draft)
    measurements = [
        (
            report.__name__,
            layout,
            repetition,
            *measure_query(report(spark, data_dir, store_dir)),
        )
        for report in _REPORTS
        for repetition in range(1, repetitions + 1)
        for layout, store_dir in (("plain", None), ("rewritten", temp_store.root))
    ]
    return literal_rows(
        spark,
        "report string, layout string, repetition int,"
        " seconds double, rows_read bigint, rows_returned bigint",
        measurements,
    )
