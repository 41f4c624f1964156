"""Replay mixed change kinds in order, validating each against the statuses in effect at the time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    isnotnull,
    lit,
    struct,
    when,
)

from rollbook.changes import rules
from rollbook.functions.status import (
    violates_status_rule,
    is_active,
    is_inactive,
    status_of,
)
from rollbook.functions.times import to_instant, to_wall_clock
from rollbook.operators.accounts import join_accounts
from rollbook.operators.constraints import is_accepted
from rollbook.operators.intake import filter_new_updates
from rollbook.operators.joins import union_all
from rollbook.operators.timeline import ChunkedWindow, previous_non_null
from rollbook.operators.updates import update_by_key
from rollbook.operators.writes import quarantine, write_changes
from rollbook.sources.scratch import materialize
from rollbook.sources.store import Store
from rollbook.sources.tables import ACCOUNT_CHANGES, CREDENTIALS, USERS


def replay_account_changes(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Apply name, status, password and login changes in `seq` order, enforcing all rules.

    Changes to nonexistent credentials are ignored. Returns every user's final state and
    count of rejected changes.
    """
    store = Store(spark, data_dir, store_dir)
    user_kinds = ("first_name", "user_status")
    with store.commit("replay_account_changes", ACCOUNT_CHANGES) as commit:
        users, credentials = commit.read(USERS), commit.read(CREDENTIALS)
        feed = commit.read(ACCOUNT_CHANGES)
        feed = feed.filter(rules.is_kind(*user_kinds, *rules.CREDENTIAL_KINDS))
        # Logins never supersede each other: the latest timestamp is kept regardless of order.
        feed = feed.selectExpr("*", "nullif(kind, 'login') AS sets")
        feed = filter_new_updates(commit, feed, subject=["id_usuario", "sets"]).drop(
            "sets"
        )
        changes = with_effective_statuses(
            feed.distinct(), users, credentials, like=feed
        )
        validated = materialize(validate_in_order(changes, user_kinds))
        users, credentials = apply_accepted_changes(
            validated, users, credentials, user_kinds
        )
        write_changes(commit, USERS, users)
        write_changes(commit, CREDENTIALS, credentials)
        quarantine(commit, validated)
    return join_accounts(users, credentials, "left").select(
        "id_usuario",
        "nombre",
        "estado",
        "credential_estado",
        "hash_password",
        "salt",
        to_wall_clock("ultima_sesion").alias("ultima_sesion"),
        coalesce("refused", lit(0)).alias("refused"),
    )


def refused_activations_in_order(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return attempts to activate a credential whose user was inactive at that point in the feed.

    `status_seq` identifies the change that set the user's status, or is null for the stored status.
    """
    store = Store(spark, data_dir, store_dir)
    is_activation = rules.is_kind("credential_status") & is_active("new_value")
    feed = store.read(ACCOUNT_CHANGES).filter(
        is_activation | rules.is_kind("user_status")
    )
    changes = feed.select(
        "seq", "id_usuario", "changed_at", "kind", "new_value"
    ).distinct()
    changes = with_effective_statuses(
        changes, store.read(USERS), store.read(CREDENTIALS), like=feed
    )
    is_rejected = is_activation & col("has_credential") & is_inactive("user_estado")
    return changes.filter(is_rejected).select(
        "seq", "id_usuario", "changed_at", "status_seq"
    )


def with_effective_statuses(
    changes: DataFrame, users: DataFrame, credentials: DataFrame, like: DataFrame
) -> DataFrame:
    """Return changes to existing users, with the account state immediately before each change.

    Adds `user_estado`, the `status_seq` of the change that set it, `has_credential`, and
    `in_breach` (whether the account violates the status rule). Accepted changes never introduce a
    violation, so one can only come from the stored state and lasts until a change resolves it.
    A single scan is therefore enough. `like` is a cheap proxy for `changes`; see `ChunkedWindow`.
    """
    scanned = scan_statuses(changes, users, credentials, like)
    return scanned.filter("has_user").drop("has_user", "began_in_breach")


def scan_statuses(
    changes: DataFrame,
    users: DataFrame,
    credentials: DataFrame,
    like: DataFrame | None = None,
) -> DataFrame:
    """Like `with_effective_statuses`, but keep all changes and add `has_user` and `began_in_breach`.

    If `like` is omitted, `changes` must be cheap to read multiple times.
    """
    sets_status = rules.is_kind("user_status") & status_of("new_value").isNotNull()
    # Union in each user's stored state as a null-`seq` row, which sorts first, to avoid a join.
    stored_state = struct(
        "estado",
        isnotnull("id_credencial").alias("has_credential"),
        violates_status_rule("estado", "credential_estado").alias("in_breach"),
    )
    accounts = join_accounts(users, credentials, "left")
    scanned = ChunkedWindow(
        changes if like is None else like, ["id_usuario"], ["seq"]
    ).scan(
        union_all(
            [changes, accounts.select("id_usuario", stored_state.alias("stored_state"))]
        ),
        cheap=like is None,
        stored=previous_non_null("stored_state"),
        status=previous_non_null(when(sets_status, struct("seq", "new_value"))),
        mended=previous_non_null(when(resolves_status_violation(), True)),
    )
    return scanned.filter("stored_state IS NULL").selectExpr(
        *changes.columns,
        "IF(stored IS NULL, NULL, coalesce(status.new_value, stored.estado)) AS user_estado",
        "status.seq AS status_seq",
        "stored.has_credential",
        "stored.in_breach AND mended IS NULL AS in_breach",
        "stored IS NOT NULL AS has_user",
        "stored.in_breach AS began_in_breach",
    )


def resolves_status_violation() -> Column:
    """Return whether a change, if applied, activates the user or deactivates the credential."""
    activates_user = rules.is_kind("user_status") & is_active("new_value")
    return activates_user | (
        rules.is_kind("credential_status") & is_inactive("new_value")
    )


def validate_in_order(changes: DataFrame, user_kinds: Sequence[str]) -> DataFrame:
    """Validate changes annotated with their effective statuses. Drop those with no target row."""
    targets_credential = rules.is_kind(*rules.CREDENTIAL_KINDS) & col("has_credential")
    matched = changes.filter(rules.is_kind(*user_kinds) | targets_credential)
    return rules.validate_changes(matched, *user_kinds, *rules.CREDENTIAL_KINDS)


def apply_accepted_changes(
    validated: DataFrame,
    users: DataFrame,
    credentials: DataFrame,
    user_kinds: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Return both tables with accepted changes applied, adding a `refused` count to users."""
    login_time = when(rules.is_kind("login") & is_accepted(), to_instant("changed_at"))
    updates = materialize(
        rules.aggregate_by_user(
            validated,
            *map(rules.user_write, user_kinds),
            rules.latest_credential_status(
                rules.deactivates_user() & col("has_credential")
            ),
            rules.latest_password_update(),
            F.max(login_time).alias("last_login"),
            count("reason").alias("refused"),
        )
    )
    credential_columns = [f"last_{kind}" for kind in rules.CREDENTIAL_KINDS]
    users = update_by_key(users, updates.drop(*credential_columns), "id_usuario")
    credentials = update_by_key(
        credentials,
        updates.selectExpr("id_usuario AS usuario_id", *credential_columns),
        "usuario_id",
    )
    login_updates = {
        "ultima_sesion": greatest("ultima_sesion", "last_login"),
        "is_changed": expr("is_changed OR last_login IS NOT NULL"),
    }
    return users, credentials.withColumns(login_updates).drop("last_login")
