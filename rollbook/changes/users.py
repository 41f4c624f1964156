"""Batch updates to users' first names, statuses and emails."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, when

from rollbook.changes import rules
from rollbook.operators.accounts import join_accounts
from rollbook.operators.claims import find_rejected_updates
from rollbook.operators.constraints import is_accepted, reject_rows
from rollbook.operators.intake import filter_new_updates
from rollbook.operators.joins import lookup_join, union_all
from rollbook.operators.text_keys import with_text_keys
from rollbook.operators.timeline import ChunkedWindow, previous_non_null
from rollbook.operators.updates import update_by_key
from rollbook.operators.writes import quarantine, write_changes
from rollbook.sources.scratch import materialize
from rollbook.sources.store import Store
from rollbook.sources.tables import ACCOUNT_CHANGES, CREDENTIALS, USERS


def rename_users(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Apply the latest valid first-name change for each user.

    Returns every user's name and the `seq` of the change that set it, if any.
    """
    with Store(spark, data_dir, store_dir).commit(
        "rename_users", ACCOUNT_CHANGES
    ) as commit:
        users = commit.read(USERS)
        changes = filter_new_updates(
            commit, commit.read(ACCOUNT_CHANGES).filter(rules.is_kind("first_name"))
        )
        validated = rules.validate_changes(changes, "first_name")
        # Duplicates and unknown users can't affect the result, so aggregate the feed directly.
        updates = rules.aggregate_by_user(
            validated.filter(is_accepted()),
            rules.user_write("first_name"),
            F.max("seq").alias("last_seq"),
        )
        updated_users = update_by_key(users, updates, "id_usuario")
        write_changes(commit, USERS, updated_users)
        quarantine(
            commit, lookup_join(validated, users, "id_usuario", "left_semi").distinct()
        )
    return updated_users.select("id_usuario", "nombre", "last_seq")


def set_user_status(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Apply user status changes.

    Deactivation cascades to the credential, and reactivating the user doesn't undo that, so every
    transition matters, not only the latest. Returns every user's status, deactivation count and
    credential status.
    """
    store = Store(spark, data_dir, store_dir)
    with store.commit("set_user_status", ACCOUNT_CHANGES) as commit:
        users = commit.read(USERS)
        feed = filter_new_updates(
            commit, commit.read(ACCOUNT_CHANGES).filter(rules.is_kind("user_status"))
        )
        transitions = materialize(_get_status_transitions(feed, users))
        deactivations = count_if(rules.deactivates_user()).alias("deactivations")
        user_updates = rules.aggregate_by_user(
            transitions, rules.user_write("user_status"), deactivations
        )
        credential_updates = rules.aggregate_by_credential(
            transitions, rules.latest_credential_status(rules.deactivates_user())
        )
        users = update_by_key(users, user_updates, "id_usuario")
        credentials = update_by_key(
            commit.read(CREDENTIALS), credential_updates, "usuario_id"
        )
        write_changes(commit, USERS, users)
        write_changes(commit, CREDENTIALS, credentials)
        quarantine(commit, transitions)
    accounts = join_accounts(users, credentials, "left").fillna(0, ["deactivations"])
    return accounts.select("id_usuario", "estado", "deactivations", "credential_estado")


def _get_status_transitions(feed: DataFrame, users: DataFrame) -> DataFrame:
    """Return existing users' validated status changes, with the prior status in `user_estado`."""
    # To avoid a join, union in each user's stored status as a row whose null `seq` sorts first.
    stored_statuses = users.selectExpr("id_usuario", "estado AS stored_estado")
    scanned = ChunkedWindow(feed, ["id_usuario"], ["seq"]).scan(
        union_all(
            [rules.validate_changes(feed.distinct(), "user_status"), stored_statuses]
        ),
        stored=previous_non_null("stored_estado"),
        sent=previous_non_null(when(is_accepted(), col("new_value"))),
    )
    return scanned.filter("stored IS NOT NULL").selectExpr(
        *feed.columns, "coalesce(sent, stored) AS user_estado", "reason"
    )


def update_emails_in_order(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Apply email changes in order, enforcing uniqueness at each step.

    An address is unavailable until its owner changes to another one. Returns each change's outcome
    and the user's email immediately after it.
    """
    store = Store(spark, data_dir, store_dir)
    with store.commit("update_emails_in_order", ACCOUNT_CHANGES) as commit:
        users = commit.read(USERS)
        stored_emails = users.selectExpr("id_usuario", "email AS stored_email")
        feed = filter_new_updates(
            commit, commit.read(ACCOUNT_CHANGES).filter(rules.is_kind("email"))
        )
        changes = materialize(
            rules.validate_changes(
                lookup_join(feed.distinct(), stored_emails, "id_usuario"), "email"
            )
        )
        matched = changes.filter("stored_email IS NOT NULL")
        conflicts = _find_email_conflicts(matched.filter(is_accepted()), users)
        validated = materialize(
            reject_rows(matched.join(conflicts, "seq", "left"), "taken")
        )
        updates = rules.aggregate_by_user(validated, rules.user_write("email"))
        write_changes(commit, USERS, update_by_key(users, updates, "id_usuario"))
        quarantine(commit, validated)

    applied_email = when(is_accepted(), col("new_value"))
    window = ChunkedWindow(validated, ["id_usuario"], ["seq"])
    with_previous_email = window.scan(
        validated, cheap=True, earlier=previous_non_null(applied_email)
    )
    outcome = when(is_accepted(), "applied").when(
        col("reason") == "email:unique", "taken"
    )
    outcomes = with_previous_email.select(
        "seq",
        "id_usuario",
        outcome.otherwise("invalid").alias("outcome"),
        coalesce(applied_email, "earlier", "stored_email").alias("email_after"),
    )
    unmatched = changes.filter("stored_email IS NULL")
    return union_all(
        [outcomes, unmatched.selectExpr("seq", "id_usuario", "'no_user' AS outcome")]
    )


def _find_email_conflicts(changes: DataFrame, users: DataFrame) -> DataFrame:
    requests = changes.selectExpr("seq AS position", "id_usuario", "new_value AS email")
    requests, users = with_text_keys(["email"], requests, users)
    ownership_exprs = ("CAST(id_usuario AS string) AS holder", "email_key AS key")
    rejected = find_rejected_updates(
        requests.selectExpr("position", *ownership_exprs),
        users.selectExpr(*ownership_exprs),
    )
    return rejected.selectExpr("position AS seq", "'email:unique' AS taken")
