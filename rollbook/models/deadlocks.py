"""Predict which activation calls are likely to deadlock, so that risky ones can be staggered."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, date_trunc, get, log

from rollbook.functions.attempts import DEADLOCK_STATE
from rollbook.functions.times import time_literal
from rollbook.models.logistic import LogisticModel
from rollbook.operators.joins import lookup_join
from rollbook.sources.scratch import materialize
from rollbook.sources.store import Store
from rollbook.sources.tables import ACTIVATION_CALLS


def contention_features() -> dict[str, Column]:
    """Return call counts per minute and per user, log-transformed because both are long-tailed."""
    return {
        "log_minute_calls": log("minute_calls"),
        "log_user_calls": log("user_calls"),
    }


def deadlock_risk_model(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    learn_before: str = "2025-11-06 00:00:00",
) -> DataFrame:
    """Train a first-attempt deadlock classifier on calls before `learn_before`; score the rest.

    The model is saved with its evaluation metrics on the later calls, whose labels are held out
    from training.
    """
    store = Store(spark, data_dir, store_dir)
    calls_df = materialize(
        store.read(ACTIVATION_CALLS)
        .select(
            "call_id",
            "id_usuario",
            date_trunc("minute", "called_at").alias("minute"),
            (col("called_at") >= time_literal(learn_before)).alias("held_out"),
            (get("attempt_states", 0) == DEADLOCK_STATE).alias("deadlocked"),
        )
        .filter("id_usuario IS NOT NULL AND deadlocked IS NOT NULL")
        .distinct()
    )
    enriched_df = calls_df
    for key, count_col in (("minute", "minute_calls"), ("id_usuario", "user_calls")):
        enriched_df = lookup_join(
            enriched_df, calls_df.groupBy(key).agg(count("*").alias(count_col)), key
        )
    enriched_df = materialize(enriched_df)

    features = contention_features()
    model = LogisticModel.fit(
        enriched_df.filter("NOT held_out"), features, "deadlocked"
    )
    scored_df = enriched_df.filter("held_out").withColumn(
        "risk", model.probability(features)
    )
    with store.commit("deadlock_risk_model") as commit:
        model.save(commit, scored_df, "risk", "deadlocked")
    return scored_df.select(
        "call_id", "minute_calls", "user_calls", "deadlocked", "risk"
    )
