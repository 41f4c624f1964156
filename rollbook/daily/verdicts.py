"""Validate changes to existing accounts within a sequence of mixed requests.

Requests are ordered by `seq`, and `origin` identifies each request's target user.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnotnull, lit, struct, when

from rollbook.changes import rules
from rollbook.changes.activation import call_failure_reason
from rollbook.changes.groups import GROUP_KINDS, ROLLED_BACK
from rollbook.changes.replay import resolves_status_violation, scan_statuses
from rollbook.loads.credentials import (
    classify_credentials,
    reject_duplicate_credentials,
)
from rollbook.operators.constraints import is_accepted, reject_rows
from rollbook.operators.joins import filter_to_key_range, lookup_join, union_all
from rollbook.sources.scratch import materialize_to_parquet
from rollbook.sources.spec import Table
from rollbook.sources.store import Draft
from rollbook.sources.tables import ACTIVATION_CALLS

_USER_KINDS = ("first_name", "user_status", "set_active")
_WRITE_KINDS = (*rules.USER_COLUMNS, "credential_status", "password")

# The feed position of the last applied write, per feed, write kind and user id.
_WRITE_ORDER_COLUMNS = ("committed_at", "tx_id", "feed_seq")
_LAST_WRITES = Table.internal(
    "last_writes", subject="string", **dict.fromkeys(_WRITE_ORDER_COLUMNS, "bigint")
)
_SUBJECT_KEY_SQL = "feed || ' ' || kind || ' ' || id_usuario AS subject"
_FAILED_GROUPS = Table.internal("failed_groups", group_id="bigint", failed_on="date")


def mark_superseded_writes(commit: Draft, requests: DataFrame) -> DataFrame:
    """Flag writes that arrive after a newer one was applied, and set their `kind` to null."""
    if not commit.holds(_LAST_WRITES):
        return requests.withColumn("overtaken", lit(False))
    last_writes = commit.read(_LAST_WRITES).select(
        "subject", struct(*_WRITE_ORDER_COLUMNS).alias("standing")
    )
    is_superseded = struct(*_WRITE_ORDER_COLUMNS) < col("standing")
    is_write = rules.is_kind(*_WRITE_KINDS).eqNullSafe(True)
    writes = requests.filter(is_write).selectExpr("*", _SUBJECT_KEY_SQL)
    marked = lookup_join(writes, last_writes, "subject").withColumns(
        {
            "overtaken": is_superseded,
            "kind": when(is_superseded, None).otherwise(col("kind")),
        }
    )
    return _replace_rows(requests, is_write, marked.drop("subject", "standing"))


def save_last_writes(commit: Draft, applied: DataFrame) -> None:
    """Save the latest write positions for `mark_superseded_writes`.

    Logins aren't tracked, since the latest timestamp is kept regardless of arrival order.
    """
    writes = applied.filter(rules.is_kind(*_WRITE_KINDS))
    last_writes = writes.groupBy("feed", "kind", "id_usuario").agg(
        F.max(struct(*_WRITE_ORDER_COLUMNS)).alias("place")
    )
    write = commit.patch if commit.holds(_LAST_WRITES) else commit.replace
    write(_LAST_WRITES, last_writes.selectExpr(_SUBJECT_KEY_SQL, "place.*"))


def validate_against_status_rule(
    commit: Draft, requests: DataFrame, users: DataFrame, credentials: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Validate new credentials and non-email changes against the statuses as of each request.

    Returns the credential requests and the changes. A change keeps its full payload, and its
    `reason` is meaningful only if `has_target` is true. Its `id_usuario` is set to the origin; if
    the submitted id differs, that id is kept in `sent_id`.
    """
    kinds = (*_USER_KINDS, *rules.CREDENTIAL_KINDS)
    requests = requests.filter(rules.is_kind("new_credential", *kinds)).selectExpr(
        "origin AS id_usuario",
        "nullif(id_usuario, origin) AS sent_id",
        *(
            "seq",
            "day",
            "feed",
            *_WRITE_ORDER_COLUMNS,
            "group_id",
            "changed_at",
            "kind",
        ),
        *("new_value", "new_salt", "estado", "nuevo_activo", "attempt_states"),
    )
    with_statuses = scan_statuses(
        requests.filter("id_usuario IS NOT NULL"), users, credentials
    )
    call_error = when(col("feed") == ACTIVATION_CALLS.name, call_failure_reason())
    validated = rules.validate_changes(with_statuses, *kinds).withColumn(
        "reason", coalesce(call_error, "reason")
    )
    unmatched = requests.filter("id_usuario IS NULL").withColumn("has_user", lit(False))
    validated, _ = materialize_to_parquet(
        union_all([validated.drop("status_seq"), unmatched]), compact=True
    )

    credential_requests = validated.filter("kind = 'new_credential'").selectExpr(
        "seq",
        "coalesce(id_usuario, sent_id) AS usuario_id",
        "estado",
        "new_value AS hash_password",
        "new_salt AS salt",
        "user_estado",
    )
    new_credentials = reject_duplicate_credentials(
        classify_credentials(credential_requests, credentials)
    )

    creation_seqs = new_credentials.filter("is_new").selectExpr(
        "usuario_id AS id_usuario", "seq AS since"
    )
    changes = validated.filter("kind != 'new_credential'")
    affects_credential = rules.is_kind("user_status", *rules.CREDENTIAL_KINDS)
    lacks_credential = affects_credential & expr("has_user AND NOT has_credential")
    rechecked = lookup_join(
        changes.filter(lacks_credential), creation_seqs, "id_usuario"
    )
    rechecked = rechecked.withColumn(
        "has_credential", expr("(seq > since) IS TRUE")
    ).drop("since")
    has_target = col("has_user") & (rules.is_kind(*_USER_KINDS) | col("has_credential"))
    changes = _replace_rows(changes, lacks_credential, rechecked).withColumn(
        "has_target", has_target
    )
    return new_credentials, _roll_back_failed_groups(commit, changes)


def _roll_back_failed_groups(commit: Draft, validated: DataFrame) -> DataFrame:
    """Roll back a group's name and credential status changes if any of them is rejected.

    A rolled-back change can't resolve a status violation, so passwords and logins are revalidated.
    """
    in_group = rules.is_kind(*GROUP_KINDS) & col("has_target")
    members = validated.filter(in_group)
    failed_groups = (
        members.filter(~is_accepted())
        .selectExpr("group_id", "day AS failed_on")
        .distinct()
    )
    previous_failures = filter_to_key_range(
        commit.read(_FAILED_GROUPS), members, "group_id"
    )
    commit.append(_FAILED_GROUPS, failed_groups)
    failed_groups = (
        failed_groups.union(previous_failures)
        .groupBy("group_id")
        .agg(F.min("failed_on").alias("failed_on"))
    )
    rollback_reason = when(col("failed_on") <= col("day"), ROLLED_BACK)
    can_roll_back = in_group & is_accepted() & isnotnull("group_id")
    members = reject_rows(
        lookup_join(validated.filter(can_roll_back), failed_groups, "group_id"),
        rollback_reason,
    ).drop("failed_on")
    validated = _replace_rows(validated, can_roll_back, members)

    has_initial_violation = expr("began_in_breach IS TRUE")
    resolutions = validated.filter(
        has_initial_violation & resolves_status_violation() & is_accepted()
    )
    resolutions = rules.aggregate_by_user(resolutions, F.min("seq").alias("mended_at"))
    recheck_kinds = ("password", "login")
    needs_recheck = has_initial_violation & rules.is_kind(*recheck_kinds)
    to_recheck = lookup_join(validated.filter(needs_recheck), resolutions, "id_usuario")
    to_recheck = to_recheck.withColumn(
        "in_breach", expr("mended_at IS NULL OR seq < mended_at")
    )
    return _replace_rows(
        validated,
        needs_recheck,
        rules.validate_changes(to_recheck.drop("mended_at"), *recheck_kinds),
    )


def _replace_rows(
    df: DataFrame, condition: Column, replacements: DataFrame
) -> DataFrame:
    """Replace matching rows without rewriting the others. `condition` must never be null."""
    return union_all(
        [df.filter(~condition), materialize_to_parquet(replacements, compact=True)[0]]
    )
