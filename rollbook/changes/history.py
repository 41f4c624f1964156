"""Reconstruct user history from the change feed. None of these jobs modifies the user table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, max_by, when

from rollbook.changes import rules
from rollbook.functions.text import collated
from rollbook.functions.times import time_literal
from rollbook.operators.constraints import is_accepted
from rollbook.operators.joins import union_all
from rollbook.operators.timeline import (
    ChunkedWindow,
    next_non_null,
    previous_non_null,
    sum_before,
)
from rollbook.sources.scratch import materialize_to_parquet
from rollbook.sources.store import Store
from rollbook.sources.tables import ACCOUNT_CHANGES, USERS

STATUS_HISTORY = "user_status_history"
CHANGE_IMAGES = "user_change_images"

_KINDS = ("first_name", "user_status")


def users_as_of(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    time: str = "2025-11-01 00:00:00",
) -> DataFrame:
    """Return each user's first name and status as of `time`, alongside the latest values.

    Producer clocks may lag, so the cutoff is the highest `seq` timestamped at or before `time`.
    """
    store = Store(spark, data_dir, store_dir)
    feed = store.read(ACCOUNT_CHANGES)
    cutoff_seq = (
        feed.filter(col("changed_at") <= time_literal(time)).agg(F.max("seq")).scalar()
    )
    changes = _get_accepted_changes(feed, *_KINDS).withColumn(
        "within_cut", col("seq") <= cutoff_seq
    )
    aggregates, output_columns = [], []
    for suffix, in_range in (("at_cut", col("within_cut")), ("latest", lit(True))):
        for kind in _KINDS:
            column = rules.USER_COLUMNS[kind]
            output_name = f"{column}_{suffix}"
            order_key = when(rules.is_kind(kind) & in_range, col("seq"))
            aggregates.append(max_by("new_value", order_key).alias(output_name))
            output_columns.append(coalesce(output_name, column).alias(output_name))
    users = store.read(USERS).join(
        rules.aggregate_by_user(changes, *aggregates), "id_usuario", "left"
    )
    return users.select("id_usuario", *output_columns)


def user_status_history(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write and return each user's status history (SCD Type 2), from sign-up to the open period.

    Version 0 is the stored status. A new period starts only when the status actually changes.
    """
    store = Store(spark, data_dir, store_dir)
    feed = _get_accepted_changes(store.read(ACCOUNT_CHANGES), "user_status").selectExpr(
        "id_usuario",
        "new_value AS estado",
        "seq AS from_seq",
        "changed_at AS valid_from",
    )
    stored = store.read(USERS).selectExpr(
        "id_usuario", "estado", "fecha_registro AS valid_from"
    )
    # The stored row has a null `from_seq`, so it sorts first. Unknown users have no stored row.
    is_stored = isnull("from_seq")
    rows, row_count = materialize_to_parquet(union_all([stored, feed.distinct()]))
    window = ChunkedWindow(rows, ["id_usuario"], ["from_seq"], row_count)
    statuses = window.scan(
        rows,
        cheap=True,
        before=previous_non_null("estado"),
        has_user=previous_non_null(when(is_stored, True)),
    )
    periods = window.scan(
        statuses.filter(
            is_stored | (col("has_user") & _is_changed("before", "estado"))
        ),
        version=sum_before(lit(1)),
        valid_to=next_non_null("valid_from"),
    )
    columns = ("id_usuario", "version", "estado", "from_seq", "valid_from", "valid_to")
    with store.commit("user_status_history") as commit:
        commit.replace(STATUS_HISTORY, periods.select(*columns))
    return store.read(STATUS_HISTORY)


def user_change_images(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write and return an audit trail: name and status before and after each accepted change."""
    store = Store(spark, data_dir, store_dir)
    feed = _get_accepted_changes(store.read(ACCOUNT_CHANGES), *_KINDS).selectExpr(
        "seq",
        "id_usuario",
        "IF(kind = 'first_name', new_value, NULL) AS nombre",
        "IF(kind = 'user_status', new_value, NULL) AS estado",
    )
    # The stored row has a null `seq`, so it sorts first. Unknown users have no stored row.
    with_previous = ChunkedWindow(feed, ["id_usuario"], ["seq"]).scan(
        union_all(
            [
                feed.distinct(),
                store.read(USERS).select("id_usuario", "nombre", "estado"),
            ]
        ),
        old_nombre=previous_non_null("nombre"),
        old_estado=previous_non_null("estado"),
        has_user=previous_non_null(when(isnull("seq"), True)),
    )
    images = with_previous.filter("has_user").selectExpr(
        "seq",
        "id_usuario",
        "old_nombre",
        "coalesce(nombre, old_nombre) AS new_nombre",
        "old_estado",
        "coalesce(estado, old_estado) AS new_estado",
    )
    images = images.withColumn(
        "status_changed", _is_changed("old_estado", "new_estado")
    )
    with store.commit("user_change_images") as commit:
        commit.replace(CHANGE_IMAGES, images)
    return store.read(CHANGE_IMAGES)


def _get_accepted_changes(feed: DataFrame, *kinds: str) -> DataFrame:
    return rules.validate_changes(feed.filter(rules.is_kind(*kinds)), *kinds).filter(
        is_accepted()
    )


def _is_changed(old_col: str, new_col: str) -> Column:
    return (col(old_col) != col(new_col)) & (collated(old_col) != collated(new_col))
