"""Table layouts that act like indexes, each enabling data skipping for one kind of filter.

The base tables are bucketed by user id; every other layout is a copy, read through
`rollbook.plans.access`. Each job replaces its previous layout in one commit, preserves all rows
and values, and builds its report from the written data.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, to_date, when

from rollbook.functions.status import status_of
from rollbook.functions.text import fold_or_null, needs_collation
from rollbook.functions.times import to_wall_clock
from rollbook.operators.accounts import join_accounts
from rollbook.operators.joins import union_all
from rollbook.operators.text_keys import merge_spellings, with_text_keys
from rollbook.plans.access import (
    CREDENTIALS_BY_ID,
    CREDENTIALS_BY_LOGIN,
    USERS_BY_SURNAME,
    USERS_BY_TEXT,
    status_layout_name,
)
from rollbook.sources.buckets import BucketSpec
from rollbook.sources.store import Draft, Store
from rollbook.sources.tables import CREDENTIALS, USERS

# Target rows per file, with a minimum file count so that small tables also allow file skipping.
_ROWS_PER_FILE = 2_000_000
_MIN_FILES = 16


def lay_out_by_user(draft: Draft) -> None:
    """Rewrite both tables with the same bucketing by user id, which also compacts their patches."""
    num_buckets = _file_count(draft.read(USERS).count())
    for table, column in ((USERS, "id_usuario"), (CREDENTIALS, "usuario_id")):
        draft.replace(table, draft.read(table), buckets=BucketSpec(num_buckets, column))


def write_key_layouts(draft: Draft) -> None:
    """Write sorted copies of credentials by id, and of users by username and by email."""
    users = draft.read(USERS)
    credentials = draft.read(CREDENTIALS)
    user_count = users.count()
    sorted_credentials = _range_partition_and_sort(
        credentials, user_count, "id_credencial"
    )
    draft.replace(CREDENTIALS_BY_ID, sorted_credentials, copy_of=CREDENTIALS)
    for column in USERS.unique:
        folded_users = users.withColumn(f"folded_{column}", fold_or_null(column))
        sorted_users = _range_partition_and_sort(
            folded_users, user_count, f"folded_{column}", "id_usuario"
        )
        draft.replace(USERS_BY_TEXT[column], sorted_users, copy_of=USERS)


def write_status_layouts(draft: Draft) -> None:
    """Partition users by active flag and status, and credentials by status, without a shuffle."""
    status = coalesce(status_of("estado"), lit("OTHER"))
    for table, partition_columns in (
        (USERS, ["activo", "status"]),
        (CREDENTIALS, ["status"]),
    ):
        df = draft.read(table).withColumn("status", status)
        draft.replace(
            status_layout_name(table), df, partition_by=partition_columns, copy_of=table
        )


def write_login_layout(draft: Draft) -> None:
    """Write a copy of credentials sorted by last login."""
    credentials = draft.read(CREDENTIALS)
    sorted_credentials = _range_partition_and_sort(
        credentials, credentials.count(), "ultima_sesion", "id_credencial"
    )
    draft.replace(CREDENTIALS_BY_LOGIN, sorted_credentials, copy_of=CREDENTIALS)


def write_surname_layout(draft: Draft) -> None:
    """Write a sorted copy of users that clusters all spellings of each surname."""
    [users] = with_text_keys(["apellido"], draft.read(USERS))
    folded_surname = when(~needs_collation("apellido_key"), col("apellido_key"))
    users = users.withColumn("folded_apellido", folded_surname)
    order = ("folded_apellido", "apellido_key", "id_usuario")
    sorted_users = _range_partition_and_sort(users, draft.read(USERS).count(), *order)
    draft.replace(USERS_BY_SURNAME, sorted_users, copy_of=USERS)


def _range_partition_and_sort(df: DataFrame, row_count: int, *order: str) -> DataFrame:
    """Sort into equal-sized range partitions. End `order` with the primary key to avoid skew."""
    return df.repartitionByRange(_file_count(row_count), *order).sortWithinPartitions(
        *order
    )


def _file_count(row_count: int) -> int:
    return max(_MIN_FILES, row_count // _ROWS_PER_FILE)


def user_id_layout_rebuild(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Bucket both tables by user id; return the full outer join of users and credentials.

    A lookup by user id then reads one bucket, and the tables join without a shuffle. This
    invalidates copies in other layouts, so run it first.
    """
    store = Store(spark, data_dir, store_dir)
    with store.commit("user_id_layout_rebuild") as draft:
        lay_out_by_user(draft)
    accounts = join_accounts(store.read(USERS), store.read(CREDENTIALS), "full")
    accounts = accounts.withColumn("id_usuario", coalesce("id_usuario", "usuario_id"))
    return accounts.withColumn("ultima_sesion", to_wall_clock("ultima_sesion")).drop(
        "usuario_id"
    )


def key_layout_rebuild(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rebuild the layouts for lookups by user id, credential id, username and email.

    For the last three, reports the sorted copy's row count and the number of rows that every
    lookup must read because their text requires a collated comparison.
    """
    store = Store(spark, data_dir, store_dir)
    with store.commit("key_layout_rebuild") as draft:
        lay_out_by_user(draft)
        write_key_layouts(draft)
    layouts = {"id_credencial": (CREDENTIALS_BY_ID, "id_credencial")}
    layouts |= {
        column: (USERS_BY_TEXT[column], f"folded_{column}") for column in USERS.unique
    }
    return union_all(
        store.read(layout).selectExpr(
            f"'{key}' AS lookup_key",
            "count(*) AS row_count",
            f"count_if({sort_column} IS NULL) AS unsorted",
        )
        for key, (layout, sort_column) in layouts.items()
    )


def status_layout_rebuild(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rebuild the active flag and status layouts; report the row count and id range per value."""
    store = Store(spark, data_dir, store_dir)
    with store.commit("status_layout_rebuild") as draft:
        write_status_layouts(draft)
    users = store.read(status_layout_name(USERS)).selectExpr(
        "stack(2, 'ix_usuario_activo', CAST(activo AS string), 'ix_usuario_estado', estado)"
        " AS (index_name, key_value)",
        "id_usuario AS id",
    )
    credentials = store.read(status_layout_name(CREDENTIALS)).selectExpr(
        "'ix_cred_estado' AS index_name", "estado AS key_value", "id_credencial AS id"
    )
    spelling_stats = (
        union_all([users, credentials])
        .groupBy("index_name", "key_value")
        .agg(
            count("*").alias("rows"),
            F.min("id").alias("low"),
            F.max("id").alias("high"),
        )
    )
    return merge_spellings(
        spelling_stats,
        "key_value",
        ["index_name"],
        row_count=F.sum("rows"),
        min_id=F.min("low"),
        max_id=F.max("high"),
    )


def session_layout_rebuild(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rebuild the last-login layout; report logins per day, grouping nulls under `never`."""
    store = Store(spark, data_dir, store_dir)
    with store.commit("session_layout_rebuild") as draft:
        write_login_layout(draft)
    return (
        store.read(CREDENTIALS_BY_LOGIN)
        .groupBy(to_date("ultima_sesion").alias("login_day"))
        .agg(
            count("*").alias("credentials"),
            to_wall_clock(F.min("ultima_sesion")).alias("first_login"),
            to_wall_clock(F.max("ultima_sesion")).alias("last_login"),
        )
        .withColumn("login_day", expr("coalesce(CAST(login_day AS string), 'never')"))
    )


def surname_layout_rebuild(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rebuild the surname layout; report the number of users and spellings per surname."""
    store = Store(spark, data_dir, store_dir)
    with store.commit("surname_layout_rebuild") as draft:
        write_surname_layout(draft)
    return (
        store.read(USERS_BY_SURNAME)
        .groupBy("apellido_key", "apellido")
        .agg(count("*").alias("users"), F.min("id_usuario").alias("min_id"))
        .groupBy("apellido_key")
        .agg(
            F.min("apellido").alias("apellido"),
            F.sum("users").alias("users"),
            count("*").alias("spellings"),
            F.min("min_id").alias("min_id"),
        )
        .drop("apellido_key")
    )
