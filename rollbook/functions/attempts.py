"""Derive an activation call's outcome from the SQLSTATE of each attempt."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, get, isnotnull, lit, when

ACTIVATION_PROCEDURE = "p_actualizar_estado_activo_usuario"
MAX_ATTEMPTS = 3

# The SQLSTATEs for success and deadlock, and the deadlock error code.
SUCCESS_STATE = "00000"
DEADLOCK_STATE = "40001"
DEADLOCK_CODE = 1213


def deadlock_count() -> Column:
    """Count consecutive deadlocks from the first attempt, up to `MAX_ATTEMPTS`."""
    non_deadlock_indexes = [
        when(~get("attempt_states", attempt).eqNullSafe(DEADLOCK_STATE), attempt)
        for attempt in range(MAX_ATTEMPTS)
    ]
    return coalesce(*non_deadlock_indexes, lit(MAX_ATTEMPTS))


def call_outcome() -> dict[str, Column]:
    """Return a call's non-null `deadlocks`, `exhausted` and `succeeded` columns.

    Only deadlocks are retried, so the first attempt with any other state determines the outcome.
    """
    deadlocks = deadlock_count()
    retries_exhausted = deadlocks == MAX_ATTEMPTS
    attempt_succeeded = get("attempt_states", deadlocks).eqNullSafe(SUCCESS_STATE)
    return {
        "deadlocks": deadlocks,
        "exhausted": retries_exhausted,
        "succeeded": ~retries_exhausted & attempt_succeeded & isnotnull("nuevo_activo"),
    }
