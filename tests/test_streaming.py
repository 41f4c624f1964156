"""Tests for streaming jobs with out-of-order input, duplicates, failures and restarts."""

import pytest
from pyspark.errors import StreamingQueryException

from rollbook.jobs import JOBS, get_reference_sql
from rollbook.operators.intake import seen_table_name
from rollbook.operators.writes import quarantine_table_name
from rollbook.provisioning.exports import account_store_import
from rollbook.sources.store import Store
from rollbook.sources.tables import (
    ACCOUNT_CHANGES,
    ACTIVATION_CALLS,
    CREDENTIAL_BATCH,
    CREDENTIALS,
    USER_BATCH,
    USERS,
)
from rollbook.streaming.accounts import stream_last_login, stream_rotate_passwords
from rollbook.streaming.inserts import stream_insert_users
from tests.support.odd_data import EdgeCaseDataGenerator
from tests.support.tables import (
    assert_same_rows,
    change,
    collect_column_by_key,
    credential,
    write_delivery,
    get_quarantine_reasons,
    count_rows_written,
    run_sql,
    make_signup,
    user,
)

# (streaming job, input feed, batch job that produces the same tables and quarantine, if any)
STREAMS = [
    ("stream_coerce_credentials", CREDENTIAL_BATCH, None),
    ("stream_insert_users", USER_BATCH, None),
    ("stream_status_sync", ACCOUNT_CHANGES, "set_user_status"),
    ("stream_rotate_passwords", ACCOUNT_CHANGES, "rotate_passwords"),
    ("stream_last_login", ACCOUNT_CHANGES, None),
    ("stream_activation_outcomes", ACTIVATION_CALLS, None),
    ("stream_deadlock_bursts", ACTIVATION_CALLS, None),
]


@pytest.mark.parametrize(
    ("name", "feed", "batch_job"), STREAMS, ids=[case[0] for case in STREAMS]
)
def test_batching_and_restarts_do_not_change_the_result(
    spark, delivered, store_dir, tmp_path, stop_at_commit, name, feed, batch_job
):
    tables = EdgeCaseDataGenerator(seed=2).tables()
    rows = tables.pop(feed.name)
    data_dir, job = delivered(**tables), JOBS[name]
    write_delivery(data_dir, feed, rows[0::3])
    write_delivery(data_dir, feed, rows[1::3])
    if name != "stream_coerce_credentials":
        stop_at_commit(3)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            job(spark, data_dir, store_dir, files_per_batch=1)
    assert_same_rows(
        job(spark, data_dir, store_dir, files_per_batch=1),
        run_sql(data_dir, get_reference_sql(job)),
    )

    write_delivery(data_dir, feed, rows[2::3])
    assert_same_rows(
        job(spark, data_dir, store_dir), run_sql(data_dir, get_reference_sql(job))
    )

    if batch_job:
        batch_store_dir = str(tmp_path / "batch")
        JOBS[batch_job](spark, data_dir, batch_store_dir)
        for table in (USERS, CREDENTIALS):
            stream_store, batch_store = (
                Store(spark, data_dir, path) for path in (store_dir, batch_store_dir)
            )
            assert_same_rows(stream_store.read(table), batch_store.read(table))
        assert get_quarantine_reasons(spark, store_dir, name) == get_quarantine_reasons(
            spark, batch_store_dir, batch_job
        )


def test_batch_committed_before_failure_is_applied_exactly_once(
    spark, delivered, store_dir, stop_at_commit
):
    logins = [change(1, "login", 1)]
    data_dir = delivered(
        usuario=[user(1)], credencial_acceso=[credential(1)], account_changes=logins
    )
    stop_at_commit(1, published=True)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        stream_last_login(spark, data_dir, store_dir)
    assert stream_last_login(spark, data_dir, store_dir).first().logins == 1
    assert Store(spark, None, store_dir).current.manifest["version"] == 1


def test_stream_reprocesses_input_after_store_is_replaced(spark, delivered, store_dir):
    data_dir = delivered(user_batch=[make_signup(1)])
    stream_insert_users(spark, data_dir, store_dir)
    account_store_import(spark, data_dir, store_dir)
    assert stream_insert_users(spark, data_dir, store_dir).count() == 1


def test_late_row_with_lower_seq_replaces_conflicting_user(spark, delivered, store_dir):
    data_dir = delivered(
        user_batch=[make_signup(5), make_signup(6), make_signup(7, email=None)]
    )
    assert stream_insert_users(spark, data_dir, store_dir).count() == 2
    write_delivery(
        data_dir,
        USER_BATCH,
        [
            make_signup(1, username="NEW5"),
            make_signup(6),
            make_signup(9, username="new6"),
        ],
    )
    inserted_df = stream_insert_users(spark, data_dir, store_dir)
    assert collect_column_by_key(inserted_df, "seq", "username") == {
        1: "NEW5",
        6: "new6",
    }
    assert get_quarantine_reasons(spark, store_dir, "stream_insert_users") == {
        5: "seq:displaced",
        7: "email:not_null",
        9: "username:unique",
    }


def test_write_amplification_is_bounded_across_micro_batches(
    spark, delivered, store_dir
):
    job_name = "stream_rotate_passwords"
    num_batches = 18
    num_accounts = 500
    data_dir = delivered(credencial_acceso=map(credential, range(num_accounts)))
    for n in range(num_batches):
        changes = [
            change(2 * n, "password", n, "new"),
            change(2 * n + 1, "password", n, None),
        ]
        write_delivery(data_dir, ACCOUNT_CHANGES, changes)
    assert (
        stream_rotate_passwords(spark, data_dir, store_dir, files_per_batch=1).count()
        == num_batches
    )
    assert len(get_quarantine_reasons(spark, store_dir, job_name)) == num_batches
    assert (
        count_rows_written(store_dir, quarantine_table_name(job_name)) < 2 * num_batches
    )
    assert (
        count_rows_written(store_dir, seen_table_name(job_name)) < 2 * 2 * num_batches
    )
    # Compacted patches also store the keys they replace.
    assert (
        count_rows_written(store_dir, CREDENTIALS.name) < num_accounts + 3 * num_batches
    )
    store = Store(spark, None, store_dir)
    for table_name, earlier_entry in store.snapshot(10).manifest["tables"].items():
        assert (
            store.current.manifest["tables"][table_name]["layers"][:2]
            == earlier_entry["layers"][:2]
        )
