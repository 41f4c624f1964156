"""Resolve which users exist, and their ids, usernames and emails, as of each request.

Requests are ordered by `seq`. A user's stable identifier is the `origin`: the stored id, or the id
assigned at sign-up.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from rollbook.changes import rules
from rollbook.changes.keys import get_applied_key_changes, resolve_user_origins
from rollbook.operators.claims import find_rejected_updates
from rollbook.operators.constraints import (
    apply_defaults,
    is_accepted,
    unpivot_keys,
    reject_rows,
    validate,
)
from rollbook.operators.joins import lookup_join, union_all
from rollbook.operators.sieve import sieve
from rollbook.operators.text_keys import with_text_keys
from rollbook.operators.timeline import number_rows
from rollbook.sources.scratch import materialize, materialize_to_parquet
from rollbook.sources.tables import USERS


class PopulationChanges(NamedTuple):
    """Validated sign-ups and email changes, new users with their `seq`, and applied key changes."""

    signups: DataFrame
    emails: DataFrame
    newcomers: DataFrame
    newcomer_count: int
    moves: DataFrame


def resolve_population_changes(
    requests: DataFrame, users: DataFrame, credentials: DataFrame, max_id: int
) -> PopulationChanges:
    """Resolve sign-ups, email changes, deletions and id changes. New ids start after `max_id`.

    These are interdependent: deleting a new user frees a username, which can allow another sign-up
    and shift all later ids. The result is therefore computed by fixed-point iteration. Each pass
    assumes which sign-ups receive the new ids that the changes reference, initially none. A pass
    is correct up to its first wrong assumption, which the next pass fixes. One pass suffices if no
    change references a new user, and usually two otherwise.
    """
    changes = requests.filter(rules.is_kind("delete", "rekey", "email"))
    changes = changes.select("seq", "kind", "id_usuario", "new_id", "new_value")
    signup_columns = (
        "seq",
        "changed_at",
        "username",
        "nombre",
        "apellido",
        "email",
        "estado",
    )
    signups = validate(
        requests.filter("kind = 'new_user'").select(*signup_columns), USERS
    )
    assumed_ids = changes.select("seq", "id_usuario").limit(0)
    assumed_count = 0
    while True:
        eligible_changes = lookup_join(
            changes, assumed_ids.withColumnRenamed("seq", "signup_seq"), "id_usuario"
        )
        eligible_changes = eligible_changes.filter(
            "signup_seq IS NULL OR signup_seq < seq"
        )
        key_changes = get_applied_key_changes(
            eligible_changes, union_all([users, assumed_ids]), credentials
        )
        emails = resolve_origins(
            changes.filter("kind = 'email'"), users, assumed_ids, key_changes
        )
        emails = emails.filter("origin IS NOT NULL").withColumn(
            "id_usuario", col("origin")
        )
        emails = materialize(
            rules.validate_changes(emails.drop("origin", "new_id"), "email")
        )
        validated_signups, emails = _validate_unique_values(
            signups, emails, key_changes, users, assumed_ids
        )

        accepted, count = materialize_to_parquet(
            validated_signups.filter(is_accepted()), compact=True
        )
        numbered = number_rows(accepted, ["seq"], "id_usuario", max_id, count=count)
        new_users, _ = materialize_to_parquet(
            apply_defaults(numbered, USERS, now=col("changed_at")), compact=True
        )
        referenced_ids = new_users.join(
            changes.select("id_usuario").distinct(), "id_usuario", "left_semi"
        )
        referenced_ids, referenced_count = materialize_to_parquet(
            referenced_ids.select(*assumed_ids.columns)
        )
        if referenced_count == assumed_count and (
            not referenced_count or referenced_ids.subtract(assumed_ids).isEmpty()
        ):
            return PopulationChanges(
                validated_signups, emails, new_users, count, key_changes
            )
        assumed_ids = referenced_ids
        assumed_count = referenced_count


def resolve_origins(
    requests: DataFrame, users: DataFrame, new_users: DataFrame, key_changes: DataFrame
) -> DataFrame:
    """Add the `origin` of the user, if any, who has `id_usuario` as of each request."""
    id_assignments = new_users.select("seq", "id_usuario", "id_usuario")
    id_assignments = id_assignments.toDF("position", "target", "origin")
    return resolve_user_origins(
        requests, union_all([key_changes, id_assignments]), users
    )


def resolve_origins_selectively(
    requests: DataFrame, users: DataFrame, population: PopulationChanges
) -> DataFrame:
    """Like `resolve_origins`, but shuffle only the requests whose id may have changed owner.

    These include all deletions and id changes. Any other id is its own `origin`, even if it
    matches no user.
    """
    affected_ids = [
        requests.filter(rules.is_kind("delete", "rekey")).select("id_usuario"),
        population.moves.selectExpr("target AS id_usuario"),
        population.newcomers.select("id_usuario"),
    ]
    affected_ids, _ = materialize_to_parquet(
        union_all(affected_ids).dropna(), compact=True
    )
    candidates, unaffected = sieve(requests, affected_ids)
    candidates, _ = materialize_to_parquet(candidates, compact=True)
    resolved, _ = materialize_to_parquet(
        resolve_origins(candidates, users, population.newcomers, population.moves),
        compact=True,
    )
    return union_all([resolved, unaffected.withColumn("origin", col("id_usuario"))])


def _validate_unique_values(
    signups: DataFrame,
    emails: DataFrame,
    key_changes: DataFrame,
    users: DataFrame,
    assumed_ids: DataFrame,
) -> list[DataFrame]:
    """Check uniqueness across sign-ups and email changes, as they can request the same address."""
    requests = [
        signups.join(assumed_ids, "seq", "left"),
        emails.withColumnRenamed("new_value", "email"),
    ]
    deletions = key_changes.filter("target IS NULL")
    conflicts = materialize(
        _find_uniqueness_conflicts(
            union_all(requests).filter(is_accepted()), deletions, users
        )
    )
    return [
        reject_rows(
            df.join(conflicts.withColumn("taken", lit(reason)), "seq", "left"), "taken"
        )
        for df, reason in (
            (signups, "username_or_email:unique"),
            (emails, "email:unique"),
        )
    ]


def _find_uniqueness_conflicts(
    requests: DataFrame, deletions: DataFrame, users: DataFrame
) -> DataFrame:
    """Return the `seq` of each request whose username or email another user has at that point."""
    requests, users = with_text_keys(USERS.unique, requests, users)
    # For a user with a known id, username and email ownership are tracked separately, since only
    # the email can change. Sign-ups and deletions affect both, so every request gets two positions.
    owner_sql = "key_name || ' of ' || id_usuario"
    key_sql = "key_name || ' ' || value AS key"
    position_sql = (
        "2 * seq + IF(key_name = 'email' AND id_usuario IS NOT NULL, 1, 0) AS position"
    )
    requested_keys = unpivot_keys(
        requests, USERS.unique, "seq", "id_usuario"
    ).selectExpr(
        position_sql, f"coalesce({owner_sql}, 'new ' || seq) AS holder", key_sql
    )
    releases = deletions.selectExpr(
        "position AS seq",
        "origin AS id_usuario",
        "explode(array('username', 'email')) AS key_name",
    ).selectExpr(position_sql, f"{owner_sql} AS holder")
    existing_keys = unpivot_keys(users, USERS.unique, "id_usuario").selectExpr(
        f"{owner_sql} AS holder", key_sql
    )
    rejected = find_rejected_updates(
        union_all([requested_keys, releases]), existing_keys
    )
    return rejected.selectExpr("position DIV 2 AS seq").distinct()
