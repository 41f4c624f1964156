"""Filtered reads that use an optimized copy of a table when the store has one.

Rows written after the copy was created are merged on read, so the result is the same either way.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit

from rollbook.functions.status import status_of
from rollbook.functions.text import collated, fold_or_null
from rollbook.functions.times import is_in_time_range
from rollbook.sources.literals import literal_rows
from rollbook.sources.spec import Table
from rollbook.sources.store import Store
from rollbook.sources.tables import CREDENTIALS, USERS

CREDENTIALS_BY_LOGIN = f"{CREDENTIALS.name}_by_login"
CREDENTIALS_BY_ID = f"{CREDENTIALS.name}_by_id"
USERS_BY_SURNAME = f"{USERS.name}_by_surname"
# Maps each text column to the copy of the users table sorted by it.
USERS_BY_TEXT = {
    "apellido": USERS_BY_SURNAME,
    "username": f"{USERS.name}_by_username",
    "email": f"{USERS.name}_by_email",
}

# Looking up more values than this would read most files of a sorted copy anyway.
_MAX_LOOKUP_TEXTS = 100


def status_layout_name(table: Table) -> str:
    """Return the name of the table's status-partitioned copy."""
    return f"{table.name}_by_status"


def read_by_status(store: Store, table: Table, status: str) -> DataFrame:
    """Read users or credentials by catalog status. Filtering on `activo` also prunes partitions."""
    target_status = status_of(lit(status))
    df = store.current.read_through(
        table, status_layout_name(table), col("status") == target_status
    )
    return df.filter(status_of("estado") == target_status)


def read_credentials_by_login(store: Store, start: str, end: str) -> DataFrame:
    """Read credentials whose last login is between `start` and `end` (UTC, inclusive)."""
    predicate = is_in_time_range("ultima_sesion", start, end)
    return store.current.read_through(
        CREDENTIALS, CREDENTIALS_BY_LOGIN, predicate
    ).filter(predicate)


def read_credentials_by_ids(store: Store, column: str, ids: Sequence[int]) -> DataFrame:
    """Read credentials whose `column` (`id_credencial` or `usuario_id`) is in `ids`."""
    predicate = col(column).isin(*ids)
    if column != CREDENTIALS.key:
        return store.read(CREDENTIALS).filter(predicate)
    return store.current.read_through(CREDENTIALS, CREDENTIALS_BY_ID, predicate).filter(
        predicate
    )


def read_users_by_surname(store: Store, surnames: Sequence[str]) -> DataFrame:
    """Read users whose surname matches one of `surnames` under the collation."""
    return _read_users_by_text(store, "apellido", surnames)


def read_candidate_users(store: Store, column: str, values: Sequence[str]) -> DataFrame:
    """Read users whose `column` is in `values`, or all users if there are too many values."""
    return (
        store.read(USERS)
        if len(values) > _MAX_LOOKUP_TEXTS
        else _read_users_by_text(store, column, values)
    )


def _read_users_by_text(store: Store, column: str, values: Sequence[str]) -> DataFrame:
    """Read users whose `column` matches one of `values` under the collation.

    Parquet statistics don't support collated comparisons, so the sorted copy stores the folded
    text, or null where folding can't determine equality. Rows with a null are always read.
    """
    may_match = lit(True)
    layout = USERS_BY_TEXT[column]
    if store.current.holds(layout):
        values_df = literal_rows(store.spark, "text string", zip(values))
        folded_values = [
            value for (value,) in values_df.select(fold_or_null("text")).collect()
        ]
        if None not in folded_values:
            may_match = col(f"folded_{column}").isin(folded_values) | isnull(
                f"folded_{column}"
            )
    return store.current.read_through(USERS, layout, may_match).filter(
        collated(column).isin(*values)
    )
