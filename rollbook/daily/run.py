"""Apply all feeds to the store, day by day."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit

from rollbook.changes.error_log import (
    append_entries,
    build_deadlock_entries,
    build_rejection_entries,
)
from rollbook.changes.keys import validate_key_changes, write_cascade
from rollbook.changes.replay import apply_accepted_changes
from rollbook.changes.rules import USER_COLUMNS, is_kind
from rollbook.daily.population import (
    resolve_population_changes,
    resolve_origins_selectively,
)
from rollbook.daily.requests import LEDGER, PENDING_REQUESTS, Inbox
from rollbook.daily.verdicts import (
    validate_against_status_rule,
    mark_superseded_writes,
    save_last_writes,
)
from rollbook.loads.credentials import assign_defaults_and_ids
from rollbook.operators.joins import union_all
from rollbook.operators.moves import get_final_ids
from rollbook.operators.writes import (
    get_max_id,
    get_max_retired_id,
    quarantine,
    retire_ids,
)
from rollbook.sources.scratch import materialize_to_parquet
from rollbook.sources.store import Draft, Store
from rollbook.sources.tables import CREDENTIALS, USERS

OUTCOMES = ("applied", "refused", "ignored", "overtaken", "waiting")

_POPULATION_KINDS = ("new_user", "email", "delete", "rekey")
_CLOSED_DAY_WATERMARK = "last_closed_day"
# The id sequence never gets this high, so a request for a higher id needn't reserve those below it.
_UNREACHABLE_ID = 2**62


def apply_all_feeds(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    through: str | None = None,
    days_per_commit: int = 31,
) -> DataFrame:
    """Apply all feeds to the store up to and including `through`, which defaults to today.

    Requests apply day by day with all rules enforced. A backlog is processed in batches of
    `days_per_commit` days, which affects the cost but not the result. Passing `through` closes the
    days up to it: a late-arriving request for a closed day applies on the next open day.

    Feed order takes precedence over source timestamps. A write that arrives after a newer one to
    the same column of the same user is `overtaken`. A request is `waiting` while it is not yet due
    or its transaction has no header with an end time. A group's name and credential status changes
    apply atomically, as in `atomic_change_groups`; a late-arriving member is rolled back if its
    group failed, but can't undo committed changes. Other kinds of change apply independently, so
    an invalid name never rolls back a deactivation or a password change.

    Each commit contains the changed rows of both tables, the log entries, the quarantined rows, a
    ledger of processed requests and a list of processed files. A rerun reads only new files.
    Returns the request count for each of the `OUTCOMES`, per day and feed.
    """
    if days_per_commit < 1:
        raise ValueError(f"days_per_commit must be positive, not {days_per_commit}")
    store = Store(spark, data_dir, store_dir)
    today = datetime.now(UTC).date()
    cutoff = date.fromisoformat(through) if through else today
    watermark = store.current.marks.get(_CLOSED_DAY_WATERMARK, "")
    new_watermark = (
        max(watermark, min(cutoff, today).isoformat()) if through else watermark
    )
    first_open_day = (
        date.fromisoformat(watermark) + timedelta(days=1) if watermark else None
    )

    inbox = Inbox(store)
    pending = inbox.pending(first_open_day, max(today, cutoff))
    day = col("day")
    due_days = sorted(
        due_day
        for (due_day,) in pending.filter(day <= cutoff).select(day).distinct().collect()
    )
    if due_days or inbox.unread or new_watermark != watermark:
        for offset in range(0, max(len(due_days), 1), days_per_commit):
            batch_days = due_days[offset : offset + days_per_commit]
            remaining_days = due_days[offset + days_per_commit :]
            with store.commit("apply_all_feeds") as commit:
                if offset == 0:
                    inbox.mark_read(commit)
                if batch_days:
                    _reserve_referenced_ids(commit, pending)
                    _apply_requests(commit, pending.filter(day.isin(batch_days)))
                if offset and remaining_days:
                    processed_days = (
                        pending.filter(day.isin(batch_days)).select(day).distinct()
                    )
                    commit.patch(
                        PENDING_REQUESTS,
                        PENDING_REQUESTS.empty(spark),
                        drops=processed_days,
                    )
                else:
                    is_pending = day.isNull() | (
                        day > (batch_days[-1] if remaining_days else cutoff)
                    )
                    commit.replace(PENDING_REQUESTS, pending.filter(is_pending))
                commit.marks[_CLOSED_DAY_WATERMARK] = (
                    watermark if remaining_days else new_watermark
                )
    return _summarise_outcomes(store)


def _summarise_outcomes(store: Store) -> DataFrame:
    pending = store.read(PENDING_REQUESTS).selectExpr(
        "day", "feed", "'waiting' AS outcome"
    )
    counts = (
        count_if(col("outcome") == outcome).alias(outcome) for outcome in OUTCOMES
    )
    requests = union_all([store.read(LEDGER), pending])
    return requests.groupBy("day", "feed").agg(count("*").alias("requests"), *counts)


def _reserve_referenced_ids(commit: Draft, pending: DataFrame) -> None:
    """Reserve existing user ids and those referenced by orphan credentials or id changes."""
    ids = commit.read(USERS).selectExpr("id_usuario AS id")
    ids = ids.union(commit.read(CREDENTIALS).select("usuario_id")).union(
        pending.select("new_id")
    )
    max_id = ids.filter(col("id") < _UNREACHABLE_ID).agg(F.max("id")).first()[0]
    retire_ids(commit, USERS, max_id or 0)


def _apply_requests(commit: Draft, due_requests: DataFrame) -> None:
    """Apply the requests in one pass: resolve each one's target user, then validate the rest.

    Most requests are shuffled once, by user. They carry their payload through the shuffle, so
    recording their outcomes needs no join.
    """
    users, credentials = commit.read(USERS), commit.read(CREDENTIALS)
    requests = mark_superseded_writes(commit, due_requests)
    population_requests, _ = materialize_to_parquet(
        requests.filter(is_kind(*_POPULATION_KINDS)), compact=True
    )
    max_user_id = get_max_retired_id(commit, USERS)
    population = resolve_population_changes(
        population_requests, users, credentials, max_user_id
    )
    retire_ids(commit, USERS, max_user_id + population.newcomer_count)
    resolved = resolve_origins_selectively(
        requests.filter(~is_kind("new_user", "email")), users, population
    )

    users = _union_new_rows(users, USERS.conform(population.newcomers))
    credential_requests, changes = validate_against_status_rule(
        commit, resolved, users, credentials
    )
    key_changes = validate_key_changes(
        resolved.filter(is_kind("delete", "rekey")), population.moves
    )

    credentials = _union_new_rows(
        credentials, _build_new_credentials(commit, credential_requests)
    )
    matched_changes = union_all([changes.filter("has_target"), population.emails])
    users, credentials = (
        df.withColumn("is_changed", expr("is_changed OR is_new"))
        for df in apply_accepted_changes(
            matched_changes, users, credentials, list(USER_COLUMNS)
        )
    )
    write_cascade(commit, users, credentials, get_final_ids(population.moves))

    other_requests = _with_validation_results(
        requests.filter(is_kind("new_credential", *_POPULATION_KINDS)),
        [population.signups, population.emails, credential_requests, key_changes],
    )
    submitted_changes = changes.withColumn(
        "id_usuario", coalesce("sent_id", "id_usuario")
    )
    _write_outcomes(
        commit,
        requests,
        union_all([other_requests, submitted_changes, requests.filter("kind IS NULL")]),
    )


def _union_new_rows(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
    return existing_df.withColumn("is_new", lit(False)).union(
        new_df.withColumn("is_new", lit(True))
    )


def _build_new_credentials(commit: Draft, requests: DataFrame) -> DataFrame:
    inserts = requests.filter("is_new")
    credentials = CREDENTIALS.conform(assign_defaults_and_ids(commit, inserts))
    retire_ids(commit, CREDENTIALS, get_max_id(commit, CREDENTIALS) + inserts.count())
    return credentials


def _with_validation_results(
    requests: DataFrame, validated_dfs: list[DataFrame]
) -> DataFrame:
    """Add `reason` and `has_target`. A request without a validation result had no target."""
    results = union_all(
        df.selectExpr("seq", "reason", "true AS has_target") for df in validated_dfs
    )
    return requests.join(results, "seq", "left")


def _write_outcomes(commit: Draft, requests: DataFrame, validated: DataFrame) -> None:
    """Write the ledger, quarantine and error log.

    `validated` contains all the requests with their validation results.
    """
    outcome_sql = """CASE WHEN has_target THEN IF(reason IS NULL, 'applied', 'refused')
                      WHEN overtaken THEN 'overtaken' ELSE 'ignored' END"""
    base_columns = (
        "feed",
        "feed_seq",
        "day",
        "kind",
        "id_usuario",
        "committed_at",
        "tx_id",
        "outcome",
    )
    detail_columns = (
        name
        for name in ("seq", *PENDING_REQUESTS.columns, "reason")
        if name not in base_columns
    )
    outcomes = validated.withColumn("outcome", expr(outcome_sql)).selectExpr(
        *base_columns,
        *(
            f"IF(outcome = 'refused', {name}, NULL) AS {name}"
            for name in detail_columns
        ),
    )
    outcomes, _ = materialize_to_parquet(outcomes, compact=True)
    commit.append(LEDGER, outcomes)
    save_last_writes(commit, outcomes.filter("outcome = 'applied'"))

    rejected = outcomes.filter("outcome = 'refused'")
    quarantine(
        commit,
        rejected.select(*PENDING_REQUESTS.columns, "reason").drop(
            "turn", "committed_at"
        ),
    )
    deadlock_entries = build_deadlock_entries(
        requests.withColumnRenamed("changed_at", "called_at"), "seq"
    )
    rejection_entries = build_rejection_entries(
        rejected.filter("reason != 'attempts:deadlocks'"), col("kind")
    )
    append_entries(
        commit, union_all([deadlock_entries, rejection_entries]), ["seq", "entry"]
    )
