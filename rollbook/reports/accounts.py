"""User lookups and reports on password changes and resets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc_nulls_last

from rollbook.functions.status import INACTIVE
from rollbook.operators.accounts import join_accounts
from rollbook.plans.access import read_by_status, read_users_by_surname
from rollbook.sources.store import Store
from rollbook.sources.tables import CREDENTIALS, USERS

_RESET_COLUMNS = ("username", "email", "requiere_reset", "ultimo_cambio")


def users_by_id_list(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    ids: Sequence[int] = (1, 2),
) -> DataFrame:
    """Return the users with the given ids."""
    return (
        Store(spark, data_dir, store_dir)
        .read(USERS)
        .filter(col("id_usuario").isin(*ids))
    )


def users_by_surname(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    surnames: Sequence[str] = ("castro", "velmunez"),
) -> DataFrame:
    """Return users matching any of the given surnames, ignoring case and accents."""
    return read_users_by_surname(Store(spark, data_dir, store_dir), surnames)


def users_by_status(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    status: str = INACTIVE,
    activo: bool = True,
) -> DataFrame:
    """Filter users by status and active flag. Defaults to inactive users with `activo` true."""
    users = read_by_status(Store(spark, data_dir, store_dir), USERS, status)
    return users.filter(col("activo") == activo)


def latest_password_changes(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, *, top: int = 10
) -> DataFrame:
    """Return the accounts with the latest password changes, breaking ties by lowest user id."""
    store = Store(spark, data_dir, store_dir)
    return (
        join_accounts(store.read(USERS), store.read(CREDENTIALS))
        .select("id_usuario", "nombre", "apellido", "ultimo_cambio")
        .orderBy(desc_nulls_last("ultimo_cambio"), "id_usuario")
        .limit(top)
    )


def users_requiring_reset(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the accounts that require a password reset."""
    store = Store(spark, data_dir, store_dir)
    pending_resets = store.read(CREDENTIALS).filter("requiere_reset")
    return join_accounts(store.read(USERS), pending_resets).select(*_RESET_COLUMNS)


def accounts_if_any_reset(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return all accounts with their reset flag, or no rows if no credential requires a reset."""
    store = Store(spark, data_dir, store_dir)
    has_pending_reset = store.read(CREDENTIALS).filter("requiere_reset").exists()
    accounts = join_accounts(store.read(USERS), store.read(CREDENTIALS))
    return accounts.filter(has_pending_reset).select(*_RESET_COLUMNS)
