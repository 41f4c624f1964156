"""Tests for apply_all_feeds against a reference model that applies requests sequentially."""

import os
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.dataset as ds
import pytest
from pyspark.sql import DataFrameWriter

from rollbook.daily.requests import LEDGER, PENDING_REQUESTS
from rollbook.daily.run import apply_all_feeds
from rollbook.operators.writes import quarantine_table_name
from rollbook.sources.store import Store
from rollbook.sources.tables import (
    ACCOUNT_CHANGES,
    CREDENTIALS,
    ERROR_LOG,
    TXN_HEADERS,
    USERS,
)
from tests.support.odd_data import EdgeCaseDataGenerator
from tests.support.one_by_one import (
    ReferenceAccountStore,
    Tables,
    deadlocks,
    deduplicate_and_sort,
)
from tests.support.tables import (
    NOON,
    assert_same_rows,
    change,
    collect_column_by_key,
    credential,
    write_delivery,
    write_all_deliveries,
    make_txn_header,
    make_key_change,
    load_all,
    new_credential,
    collect_rows,
    count_rows_written,
    make_signup,
    make_txn_statement,
    user,
)

EVENT_TIME_COLUMNS = {
    "user_batch": "received_at",
    "credential_batch": "received_at",
    "account_changes": "changed_at",
    "activation_calls": "called_at",
    "key_changes": "requested_at",
}


def day(offset: float) -> datetime:
    return NOON + timedelta(days=offset)


def collect_outcomes(store: Store, feed: str = "account_changes") -> dict[int, str]:
    return collect_column_by_key(
        store.read(LEDGER).filter(f"feed = '{feed}'"), "feed_seq", "outcome"
    )


@pytest.fixture(scope="module")
def busy_data(tmp_path_factory) -> str:
    """Write edge-case data with slightly out-of-order event times and many new user IDs."""
    tables = EdgeCaseDataGenerator(seed=3).tables()
    rng = random.Random(3)
    for feed, time_column in EVENT_TIME_COLUMNS.items():
        rows = deduplicate_and_sort(
            tables[feed], "call_id" if feed == "activation_calls" else "seq"
        )
        for index, row in enumerate(rows):
            row[time_column] = day(
                2.9 * index / len(rows) - 0.45 - rng.choice([0, 0, 0, 0.04])
            )
            row["group_id"] = index // 5
            if rng.random() < 0.3:
                row["id_usuario"] = row["usuario_id"] = rng.randrange(121, 160)
    return write_all_deliveries(tmp_path_factory.mktemp("busy"), **tables)


class SequentialReferenceModel:
    """Reference model that applies requests one at a time, ordered by day and then by feed."""

    def __init__(self, tables: Tables, failed_groups: dict[int, date]):
        self.accounts = ReferenceAccountStore(tables)
        self.failed_groups = failed_groups
        self.ledger = []
        new_ids = (row["new_id"] or 0 for row in tables["key_changes"])
        self._last_user = max(
            0, *self.accounts.users, *self.accounts.credentials, *new_ids
        )
        self._last_credential = max(
            row["id_credencial"] for row in tables["credencial_acceso"]
        )

        headers = {
            row["tx_id"]: row for row in tables["txn_headers"] if row["ended_at"]
        }
        writes = [
            row | headers[row["tx_id"]]
            for row in deduplicate_and_sort(tables["txn_statements"])
            if row["tx_id"] in headers and row["kind"] in ("set_name", "set_active")
        ]
        writes.sort(key=lambda row: (row["ended_at"], row["tx_id"]))
        calls = [row | {"seq": row["call_id"]} for row in tables["activation_calls"]]
        sorted_feeds = {
            "txn_statements": writes,
            "activation_calls": deduplicate_and_sort(calls),
        }

        requests_by_day = defaultdict(list)
        for feed, handler in (
            ("user_batch", self._add_user),
            ("credential_batch", self._add_credential),
            ("account_changes", self._change),
            ("activation_calls", self._call),
            ("txn_statements", self._write),
            ("key_changes", self.accounts.change_key),
        ):
            rows = (
                sorted_feeds[feed]
                if feed in sorted_feeds
                else deduplicate_and_sort(tables[feed])
            )
            times_by_group = defaultdict(list)
            effective_day = date.min
            for row in rows:
                times_by_group[row.get("group_id", row["seq"])].append(
                    row[EVENT_TIME_COLUMNS.get(feed, "ended_at")]
                )
            for row in rows:
                effective_day = max(
                    effective_day,
                    max(times_by_group[row.get("group_id", row["seq"])]).date(),
                )
                requests_by_day[effective_day].append((feed, row, handler))
        for self._today in sorted(requests_by_day):
            for feed, row, handler in requests_by_day[self._today]:
                entry = {"feed": feed, "feed_seq": row["seq"], "day": self._today}
                self.ledger.append(entry | {"outcome": handler(row)})

    def _change(self, row: dict) -> str:
        """Apply an account change, rolling it back if its group is known to fail."""
        if row["kind"] not in ("first_name", "credential_status"):
            return self.accounts.change(row)
        table = (
            self.accounts.users
            if row["kind"] == "first_name"
            else self.accounts.credentials
        )
        original_row = dict(table.get(row["id_usuario"], {}))
        outcome = self.accounts.change(row)
        if outcome == "refused":
            self.failed_groups.setdefault(row["group_id"], self._today)
        has_failed = self.failed_groups.get(row["group_id"], date.max) <= self._today
        if outcome == "applied" and has_failed:
            table[row["id_usuario"]] = original_row
            return "refused"
        return outcome

    def _add_user(self, row: dict) -> str:
        outcome = self.accounts.add_user(row, self._last_user + 1)
        self._last_user += outcome == "applied"
        return outcome

    def _add_credential(self, row: dict) -> str:
        outcome = self.accounts.add_credential(row, self._last_credential + 1)
        self._last_credential += outcome == "applied"
        return outcome

    def _call(self, row: dict) -> str:
        deadlock_count = deadlocks(row)
        succeeded = deadlock_count < 3 and (row["attempt_states"] or [])[
            deadlock_count : deadlock_count + 1
        ] == ["00000"]
        is_active = row["nuevo_activo"] if succeeded else None
        return self.accounts.set_active(row["id_usuario"], is_active)

    def _write(self, row: dict) -> str:
        if row["outcome"] != "COMMIT":
            return "ignored"
        if row["kind"] == "set_active":
            return self.accounts.set_active(row["id_usuario"], row["activo"])
        return self.accounts.change(
            row | {"kind": "first_name", "new_value": row["nombre"]}
        )


def assert_store_matches_reference(store: Store, data_dir: str) -> None:
    first_pass = SequentialReferenceModel(load_all(data_dir), {})
    expected = SequentialReferenceModel(load_all(data_dir), first_pass.failed_groups)
    assert_same_rows(store.read(LEDGER), expected.ledger)
    assert_same_rows(store.read(USERS), list(expected.accounts.users.values()))
    assert_same_rows(
        store.read(CREDENTIALS), list(expected.accounts.credentials.values())
    )


def test_single_commit_backfill_matches_sequential_reference(
    spark, any_data, store_dir
):
    summary = collect_rows(apply_all_feeds(spark, any_data, store_dir))
    store = Store(spark, None, store_dir)
    assert_store_matches_reference(store, any_data)

    ledger = collect_rows(store.read(LEDGER))
    for outcome, count in Counter(entry["outcome"] for entry in ledger).items():
        assert sum(row[outcome] for row in summary) == count

    quarantined = collect_rows(store.read(quarantine_table_name("apply_all_feeds")))
    assert sorted((row["feed"], row["feed_seq"]) for row in quarantined) == sorted(
        (entry["feed"], entry["feed_seq"])
        for entry in ledger
        if entry["outcome"] == "refused"
    )
    tables = load_all(any_data)
    calls = [row for row in tables["activation_calls"] if row["id_usuario"] is not None]
    deadlock_counts = list(map(deadlocks, deduplicate_and_sort(calls, "call_id")))
    other_failures = sum(row["reason"] != "attempts:deadlocks" for row in quarantined)
    log_levels = collect_column_by_key(store.read(ERROR_LOG), "id_log", "nivel")
    assert (
        len(log_levels)
        == len(tables["log_errores"])
        + sum(deadlock_counts)
        + deadlock_counts.count(3)
        + other_failures
    )


def test_results_are_unaffected_by_days_per_commit_or_restart(
    spark, busy_data, tmp_path, stop_at_commit
):
    store_dirs = {days: str(tmp_path / str(days)) for days in (31, 2, 1)}
    stop_at_commit(3)
    with pytest.raises(OSError):
        apply_all_feeds(spark, busy_data, store_dirs[1], days_per_commit=1)
    for days, store_dir in store_dirs.items():
        apply_all_feeds(spark, busy_data, store_dir, days_per_commit=days)
    baseline, *batched_stores = (
        Store(spark, None, store_dir) for store_dir in store_dirs.values()
    )
    assert [
        store.current.manifest["version"] for store in (baseline, *batched_stores)
    ] == [1, 2, 3]
    assert_store_matches_reference(baseline, busy_data)
    for store in batched_stores:
        quarantine_table = quarantine_table_name("apply_all_feeds")
        for table in (
            USERS,
            CREDENTIALS,
            ERROR_LOG,
            LEDGER,
            PENDING_REQUESTS,
            quarantine_table,
        ):
            assert_same_rows(store.read(table), baseline.read(table))

    apply_all_feeds(spark, busy_data, store_dirs[31])
    assert (
        Store(spark, None, store_dirs[31]).current.manifest == baseline.current.manifest
    )


def test_full_user_lifecycle_in_single_commit(spark, delivered, store_dir):
    data_dir = delivered(
        user_batch=[
            make_signup(1),
            make_signup(2),
            make_signup(3, username="new2", received_at=day(1)),
            make_signup(
                4, username="new2", email="new1@example.test", received_at=day(3)
            ),
        ],
        credential_batch=[new_credential(n, n, received_at=day(1)) for n in (6, 7, 8)],
        account_changes=[
            change(1, "first_name", 6, "Renamed", changed_at=day(1)),
            change(2, "email", 6, "moved@example.test", changed_at=day(1)),
            change(3, "first_name", 8, "Too early", changed_at=day(1)),
            change(4, "password", 5, "rotated", changed_at=day(3)),
        ],
        key_changes=[
            make_key_change(1, "rekey", 6, 5, requested_at=day(2)),
            make_key_change(2, "delete", 7, requested_at=day(2)),
            make_key_change(3, "delete", 8, requested_at=day(2)),
        ],
    )
    apply_all_feeds(spark, data_dir, store_dir)
    store = Store(spark, None, store_dir)
    users = store.read(USERS).select("id_usuario", "username", "nombre", "email")
    assert sorted(map(tuple, users.collect())) == [
        (5, "new1", "Renamed", "moved@example.test"),
        (8, "new2", "Nomi", "new1@example.test"),
    ]
    assert collect_column_by_key(
        store.read(CREDENTIALS), "usuario_id", "hash_password"
    ) == {5: "rotated"}
    assert collect_outcomes(store, "credential_batch") == {
        6: "applied",
        7: "applied",
        8: "refused",
    }


def test_write_amplification_is_bounded_for_simple_requests(
    spark, delivered, monkeypatch
):
    def write_and_count(writer, path):
        original_write(writer, path)
        row_counts.append(ds.dataset(path.removeprefix("file:")).count_rows())

    logins = [change(n, "login", n % 10) for n in range(2000)]
    data_dir = delivered(
        usuario=map(user, range(10)),
        credencial_acceso=map(credential, range(10)),
        account_changes=logins + logins[::7],
    )
    row_counts = []
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count)
    (summary,) = collect_rows(apply_all_feeds(spark, data_dir))
    assert summary["requests"] == summary["applied"] == len(logins)
    assert sum(row_counts) < 4.1 * len(logins)


class TestTwoRuns:
    """Incremental processing: run through 18 October, add files, then run through year end."""

    FIRST = [
        change(10, "password", 1, "older", changed_at=datetime(2025, 10, 18, 0, 30)),
        change(11, "password", 1, "newer", changed_at=datetime(2025, 10, 17, 22)),
        change(12, "login", 1, changed_at=datetime(2099, 1, 1)),
        change(20, "password", 2, "newer"),
        change(30, "first_name", 3, "Half", group_id=7),
        change(31, "credential_status", 4, "INACTIVO", group_id=7),
        change(32, "credential_status", 4, "ACTIVO", group_id=7),
        change(33, "password", 4, "still in breach"),
    ]
    SECOND = [
        change(19, "password", 2, "older"),
        change(29, "first_name", 3, "Straggler", group_id=7),
        change(18, "first_name", 2, "Late"),
        change(40, "first_name", 1, "December", changed_at=datetime(2025, 12, 1)),
    ]

    @pytest.fixture(scope="class")
    @classmethod
    def runs(cls, spark, tmp_path_factory) -> tuple[list[dict], Store]:
        """Return the first run's summary and the store after the second run."""
        data_dir = write_all_deliveries(
            tmp_path_factory.mktemp("data"),
            usuario=[
                user(n, estado="INACTIVO" if n == 4 else "ACTIVO") for n in range(100)
            ],
            credencial_acceso=map(credential, range(100)),
            account_changes=cls.FIRST,
            txn_statements=[make_txn_statement(1, 5, "set_name", 5, "Committed")],
        )
        store_dir = str(tmp_path_factory.mktemp("store"))
        summary = collect_rows(
            apply_all_feeds(spark, data_dir, store_dir, through="2025-10-18")
        )
        # Deliberately corrupt the ingested files so that any attempt to reread them fails.
        for file in Path(data_dir).rglob("part-*"):
            file_stat = file.stat()
            file.write_bytes(bytes(file_stat.st_size))
            os.utime(file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))
        write_delivery(data_dir, ACCOUNT_CHANGES, cls.SECOND + cls.FIRST)
        write_delivery(data_dir, TXN_HEADERS, [make_txn_header(5, ended=9)])
        apply_all_feeds(spark, data_dir, store_dir, through="2025-12-31")
        return summary, Store(spark, None, store_dir)

    @pytest.fixture
    def store(self, runs) -> Store:
        return runs[1]

    def test_clock_skew_does_not_restore_older_password(self, store):
        assert (
            collect_column_by_key(
                store.read(CREDENTIALS), "usuario_id", "hash_password"
            )[1]
            == "newer"
        )

    def test_late_update_is_superseded_only_by_update_to_same_column(self, store):
        assert (
            collect_column_by_key(
                store.read(CREDENTIALS), "usuario_id", "hash_password"
            )[2]
            == "newer"
        )
        assert (collect_outcomes(store)[19], collect_outcomes(store)[18]) == (
            "overtaken",
            "applied",
        )

    def test_future_dated_request_stays_pending_without_advancing_watermark(
        self, store
    ):
        days_by_seq = collect_column_by_key(store.read(LEDGER), "feed_seq", "day")
        assert (days_by_seq[18], days_by_seq[40]) == (
            date(2025, 10, 19),
            date(2025, 12, 1),
        )
        assert collect_column_by_key(
            store.read(PENDING_REQUESTS), "feed_seq", "day"
        ) == {12: date(2099, 1, 1)}

    def test_failed_group_is_rolled_back(self, store):
        assert {collect_outcomes(store)[seq] for seq in (29, 30, 31, 32, 33)} == {
            "refused"
        }
        assert_same_rows(store.read(USERS).filter("id_usuario = 3"), [user(3)])
        assert_same_rows(
            store.read(CREDENTIALS).filter("usuario_id = 4"), [credential(4)]
        )

    def test_statement_is_reported_as_waiting_until_header_arrives(self, runs, store):
        (entry,) = (row for row in runs[0] if row["feed"] == "txn_statements")
        assert (entry["day"], entry["requests"], entry["waiting"]) == (None, 1, 1)
        assert (
            collect_column_by_key(store.read(USERS), "id_usuario", "nombre")[5]
            == "Committed"
        )

    def test_second_run_writes_incrementally(self, store):
        store_dir = store.root.removeprefix("file:")
        # Three users changed, so the run writes three new rows and the three keys they replace.
        assert [
            count_rows_written(store_dir, table.name) for table in (USERS, CREDENTIALS)
        ] == [106, 100]
        for table in (
            LEDGER.name,
            ERROR_LOG.name,
            quarantine_table_name("apply_all_feeds"),
        ):
            assert count_rows_written(store_dir, table) == store.read(table).count()


def test_days_per_commit_must_be_positive(spark, odd_data):
    with pytest.raises(ValueError, match="days_per_commit"):
        apply_all_feeds(spark, odd_data, days_per_commit=0)
