"""Score accounts by similarity to deactivated ones, to shortlist dormant accounts for review."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asinh, coalesce, col, expr, isnull, lit

from rollbook.functions.status import is_inactive
from rollbook.functions.times import (
    DEFAULT_NOW,
    to_epoch_micros,
    time_literal,
    resolve_now,
)
from rollbook.models.logistic import LogisticModel
from rollbook.operators.accounts import join_accounts
from rollbook.sources.scratch import materialize
from rollbook.sources.store import Store
from rollbook.sources.tables import CREDENTIALS, USERS

_MICROS_PER_DAY = 86_400_000_000
_INPUT_COLUMNS = (
    "activo",
    "fecha_registro",
    "ultima_sesion",
    "ultimo_cambio",
    "requiere_reset",
)


def dormancy_features(now: str) -> dict[str, Column]:
    """Return the account flags, days since each timestamp, and missing-timestamp indicators."""

    def days_since(timestamp_col: str) -> Column:
        return coalesce(
            (to_epoch_micros(time_literal(now)) - to_epoch_micros(timestamp_col))
            / _MICROS_PER_DAY,
            lit(0),
        )

    return {
        "activo": col("activo"),
        "requiere_reset": col("requiere_reset"),
        "days_registered": days_since("fecha_registro"),
        "days_since_login": days_since("ultima_sesion"),
        "log_days_since_login": asinh(days_since("ultima_sesion")),
        "never_logged_in": isnull("ultima_sesion"),
        "days_since_change": days_since("ultimo_cambio"),
        "never_changed": isnull("ultimo_cambio"),
    }


def inactive_account_model(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    now: str | None = DEFAULT_NOW,
) -> DataFrame:
    """Train a classifier to identify the accounts of inactive users, and score every account.

    Accounts whose id is divisible by five form the holdout set, and the model is saved with its
    evaluation metrics on that set.
    """
    store = Store(spark, data_dir, store_dir)
    accounts_df = materialize(
        join_accounts(store.read(USERS), store.read(CREDENTIALS)).select(
            "id_usuario",
            is_inactive("estado").alias("is_inactive"),
            expr("id_usuario % 5 = 0 AS held_out"),
            *_INPUT_COLUMNS,
        )
    )
    features = dormancy_features(resolve_now(now))
    model = LogisticModel.fit(
        accounts_df.filter("NOT held_out"), features, "is_inactive"
    )
    scored_df = accounts_df.withColumn("score", model.probability(features)).drop(
        *_INPUT_COLUMNS
    )
    with store.commit("inactive_account_model") as commit:
        model.save(commit, scored_df.filter("held_out"), "score", "is_inactive")
    return scored_df
