"""Validation rules and update expressions for each kind of account change.

Every job validates changes before selecting the latest one, so a rejected change never masks an
earlier valid one. Values are always passed as columns, never interpolated into SQL.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from rollbook.functions.status import INACTIVE, violates_status_rule, is_deactivation
from rollbook.operators.constraints import (
    build_checks,
    is_accepted,
    build_rejection_reason,
)
from rollbook.operators.joins import lookup_join
from rollbook.operators.updates import last_write
from rollbook.sources.tables import CREDENTIALS, USERS

# Maps each change kind to the user column it sets to `new_value`.
USER_COLUMNS = {
    "first_name": "nombre",
    "user_status": "estado",
    "email": "email",
    "set_active": "activo",
}
CREDENTIAL_KINDS = ("credential_status", "password", "login")


def is_kind(*kinds: str) -> Column:
    return col("kind").isin(*kinds)


def get_distinct_changes(changes: DataFrame, *kinds: str) -> DataFrame:
    """Return changes of the given kinds, with duplicate deliveries removed."""
    return changes.filter(is_kind(*kinds)).distinct()


def join_user_status(
    changes: DataFrame, users: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the stored `user_estado`. By default, changes to unknown users are dropped."""
    statuses = users.selectExpr("id_usuario", "estado AS user_estado")
    return lookup_join(changes, statuses, "id_usuario", how)


def join_credential_status(
    changes: DataFrame, users: DataFrame, credentials: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the stored `credential_estado` and `user_estado`, and flag violations as `in_breach`.

    By default, changes with no matching credential are dropped. Changes to orphans are kept.
    """
    statuses = (
        credentials.selectExpr(
            "usuario_id AS id_usuario", "estado AS credential_estado"
        )
        .join(
            users.selectExpr("id_usuario", "estado AS user_estado"),
            "id_usuario",
            "left",
        )
        .withColumn(
            "in_breach", violates_status_rule("user_estado", "credential_estado")
        )
    )
    return lookup_join(changes, statuses, "id_usuario", how)


def validate_changes(changes: DataFrame, *kinds: str) -> DataFrame:
    """Add a rejection `reason` to invalid changes of the given kinds.

    Credential changes require `user_estado` and the status rule violation flag `in_breach`,
    both as of the time of the change.
    """
    reasons = (
        when(is_kind(kind), build_rejection_reason(_get_failure_conditions(kind)))
        for kind in kinds
    )
    return changes.withColumn("reason", coalesce(*reasons))


def _get_failure_conditions(kind: str) -> dict[str, Column]:
    if kind in USER_COLUMNS:
        return build_checks(USERS, **{USER_COLUMNS[kind]: "new_value"})
    if kind == "credential_status":
        violation = violates_status_rule("user_estado", "new_value")
        return build_checks(CREDENTIALS, estado="new_value") | {
            "estado:inactive_user": violation
        }
    # The status rule applies to the resulting row, regardless of which column changed.
    assignments = (
        {"hash_password": "new_value", "salt": "new_salt"} if kind == "password" else {}
    )
    return build_checks(CREDENTIALS, **assignments) | {
        "estado:inactive_user": col("in_breach")
    }


def deactivates_user() -> Column:
    """Return whether a validated change deactivates its user, given the preceding `user_estado`."""
    return is_kind("user_status") & is_deactivation("user_estado", "new_value")


def user_write(kind: str) -> Column:
    """Build an aggregate for the value set by a user's latest accepted change of this kind."""
    field = USERS.field(USER_COLUMNS[kind])
    value = col("new_value").try_cast(field.type)
    return last_write(is_kind(kind) & is_accepted(), **{field.name: value}).alias(
        f"last_{kind}"
    )


def latest_password_update() -> Column:
    """Build an aggregate for the latest accepted password change. A null salt is stored as null."""
    return last_write(
        is_kind("password") & is_accepted(),
        hash_password="new_value",
        salt="new_salt",
        ultimo_cambio="changed_at",
        requiere_reset=lit(False),
    ).alias("last_password")


def latest_credential_status(force_inactive: Column | None = None) -> Column:
    """Build an aggregate for the latest credential status, explicit or forced by user deactivation."""
    is_explicit = is_kind("credential_status")
    new_status = when(is_explicit, col("new_value")).otherwise(INACTIVE)
    condition = is_accepted() & (
        is_explicit if force_inactive is None else is_explicit | force_inactive
    )
    return last_write(condition, estado=new_status).alias("last_credential_status")


def aggregate_by_user(validated: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate to one row per user, keyed for `update_by_key` on the user table."""
    return validated.groupBy("id_usuario").agg(*aggregates)


def aggregate_by_credential(validated: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate to one row per user, keyed for `update_by_key` on the credential table."""
    return aggregate_by_user(validated, *aggregates).withColumnRenamed(
        "id_usuario", "usuario_id"
    )
