"""End-to-end store setup from a single entry point."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from rollbook.changes.activation import apply_activation_calls
from rollbook.changes.credentials import apply_password_changes
from rollbook.functions.attempts import SUCCESS_STATE
from rollbook.functions.status import ACTIVE
from rollbook.functions.times import DEFAULT_NOW, time_literal, resolve_now
from rollbook.loads.credentials import add_credentials
from rollbook.loads.users import add_users
from rollbook.operators.joins import union_all
from rollbook.plans.layouts import (
    write_login_layout,
    write_status_layouts,
    lay_out_by_user,
)
from rollbook.provisioning.bulk import (
    load_generated_credentials,
    load_generated_users,
    resolve_account_count,
)
from rollbook.provisioning.catalog import load_catalog
from rollbook.reports.accounts import latest_password_changes, users_requiring_reset
from rollbook.reports.audits import consistency_report, orphan_credentials
from rollbook.reports.errors import recent_errors
from rollbook.reports.logins import session_status_counts, sessions_between
from rollbook.reports.views import (
    public_users_view,
    reset_status_view,
    safe_credentials_view,
)
from rollbook.sources.deliveries import read_delivery
from rollbook.sources.literals import literal_rows
from rollbook.sources.store import Draft, Store
from rollbook.sources.tables import (
    ACCOUNT_TABLES,
    CREDENTIALS,
    ERROR_LOG,
    NAME_LIST,
    USERS,
)

_REPORTS = (
    orphan_credentials,
    latest_password_changes,
    sessions_between,
    users_requiring_reset,
    session_status_counts,
    recent_errors,
)
_VIEWS = (reset_status_view, public_users_view, safe_credentials_view)


def full_setup_run(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    accounts: int | None = None,
    now: str | None = DEFAULT_NOW,
    resume: bool = True,
) -> DataFrame:
    """Build a store from scratch: tables, catalog, accounts, initial changes, layouts and reports.

    Each stage is a single commit. With `resume`, an interrupted run continues from its first
    incomplete stage if the arguments match; otherwise the existing store is overwritten. Returns
    the row count of each table, report and view.
    """
    store = Store(spark, None, store_dir)
    count = resolve_account_count(spark, data_dir, accounts)
    stages = _SetupRunner(data_dir, store.root, count, resolve_now(now)).stages()
    arguments = {"accounts": count, "now": now}
    last_run = store.current.marks.get("full_setup_run", {})
    resumable = (
        resume
        and last_run.get("arguments") == arguments
        and last_run["done"] < len(stages)
    )
    for index in range(last_run["done"] if resumable else 0, len(stages)):
        with store.commit(f"setup_{stages[index].__name__}") as commit:
            stages[index](commit)
            commit.marks["full_setup_run"] = {"arguments": arguments, "done": index + 1}

    outputs = {table.name: store.read(table) for table in ACCOUNT_TABLES}
    outputs |= {report.__name__: store.read(report.__name__) for report in _REPORTS}
    outputs |= {view.__name__: view(spark, data_dir, store.root) for view in _VIEWS}
    return union_all(
        df.select(lit(name).alias("output_name"), F.count("*").alias("row_count"))
        for name, df in outputs.items()
    )


@dataclass(frozen=True)
class _SetupRunner:
    """Setup stages. The hard-coded rows are synthetic data that smoke-test the constraints."""

    data_dir: str
    store_dir: str
    count: int
    now: str

    def stages(self) -> list[Callable[[Draft], None]]:
        return [
            self.tables,
            self.users,
            self.credentials,
            self.duplicate_user,
            self.credential_without_user,
            self.first_password_change,
            self.first_activation,
            lay_out_by_user,
            self.layouts,
            self.reports,
        ]

    def tables(self, commit: Draft) -> None:
        commit.clear()
        load_catalog(commit)
        for table in (USERS, CREDENTIALS, ERROR_LOG):
            commit.replace(table, table.empty(commit.spark))

    def users(self, commit: Draft) -> None:
        names = read_delivery(commit.spark, self.data_dir, NAME_LIST)
        load_generated_users(commit, names, self.count, self.now)

    def credentials(self, commit: Draft) -> None:
        load_generated_credentials(commit, self.now)

    def duplicate_user(self, commit: Draft) -> None:
        batch = literal_rows(
            commit.spark,
            "seq bigint, username string, nombre string, apellido string, email string",
            [
                (
                    1,
                    "usuario_duplicado",
                    "Primera",
                    "Prueba",
                    "primera.prueba@example.org",
                ),
                (
                    2,
                    "usuario_duplicado",
                    "Segunda",
                    "Prueba",
                    "segunda.prueba@example.org",
                ),
            ],
        )
        validated_df = add_users(
            commit, batch.withColumn("received_at", time_literal(self.now))
        )
        _assert_reasons(validated_df, {1: None, 2: "username:unique"})

    def credential_without_user(self, commit: Draft) -> None:
        batch = literal_rows(
            commit.spark,
            "seq bigint, usuario_id bigint, estado string, hash_password string",
            [(1, -1, ACTIVE, "placeholder-hash")],
        )
        _assert_reasons(add_credentials(commit, batch), {1: "usuario_id:foreign_key"})

    def first_password_change(self, commit: Draft) -> None:
        change = literal_rows(
            commit.spark,
            "seq bigint, kind string, id_usuario bigint, new_value string, new_salt string",
            [(1, "password", 1, "placeholder-hash", "placeholder-salt")],
        )
        apply_password_changes(
            commit, change.withColumn("changed_at", time_literal(self.now))
        )

    def first_activation(self, commit: Draft) -> None:
        call = literal_rows(
            commit.spark,
            "call_id bigint, id_usuario bigint, nuevo_activo boolean, attempt_states array<string>",
            [(1, 1, True, [SUCCESS_STATE])],
        )
        apply_activation_calls(commit, call)

    def layouts(self, commit: Draft) -> None:
        write_status_layouts(commit)
        write_login_layout(commit)

    def reports(self, commit: Draft) -> None:
        for report in (consistency_report, *_REPORTS):
            commit.replace(
                report.__name__, report(commit.spark, self.data_dir, self.store_dir)
            )


def _assert_reasons(validated_df: DataFrame, expected: dict[int, str | None]) -> None:
    actual = dict(validated_df.select("seq", "reason").take(len(expected) + 1))
    if actual != expected:
        raise RuntimeError(f"the rules should have given {expected}, but gave {actual}")
