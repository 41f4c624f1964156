"""Account statuses and the status invariant: an inactive user has no active credential."""

from pyspark.sql import Column
from pyspark.sql.functions import when

from rollbook.functions.text import as_column, canonicalise

ACTIVE = "ACTIVO"
INACTIVE = "INACTIVO"
STATUSES = (ACTIVE, INACTIVE)


def status_of(status: Column | str) -> Column:
    """Normalise a status to `ACTIVO` or `INACTIVO`, ignoring case and accents; otherwise null."""
    return canonicalise(status, STATUSES)


def is_active(status: Column | str) -> Column:
    """Return whether the status is `ACTIVO`. The result is never null."""
    return status_of(status).eqNullSafe(ACTIVE)


def is_inactive(status: Column | str) -> Column:
    """Return whether the status is `INACTIVO`. The result is never null."""
    return status_of(status).eqNullSafe(INACTIVE)


def violates_status_rule(
    user_status: Column | str, credential_status: Column | str
) -> Column:
    """Return whether an inactive user has an active credential; false if either status is null."""
    return is_inactive(user_status) & is_active(credential_status)


def coerced_status(
    user_status: Column | str, credential_status: Column | str
) -> Column:
    """Return a new credential's status, coerced to `INACTIVO` if it violates the invariant."""
    return when(
        violates_status_rule(user_status, credential_status), INACTIVE
    ).otherwise(as_column(credential_status))


def is_deactivation(old_status: Column | str, new_status: Column | str) -> Column:
    """Return whether a user becomes inactive, a change that cascades to the credential."""
    return is_inactive(new_status) & ~is_inactive(old_status)
