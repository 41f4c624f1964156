"""Reports on the error log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, to_date

from rollbook.functions.attempts import ACTIVATION_PROCEDURE, DEADLOCK_STATE
from rollbook.functions.text import collated
from rollbook.operators.joins import lookup_join
from rollbook.operators.text_keys import with_text_keys
from rollbook.sources.scratch import materialize
from rollbook.sources.store import Store
from rollbook.sources.tables import ERROR_LOG


def recent_errors(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    procedure: str = ACTIVATION_PROCEDURE,
    top: int = 5,
) -> DataFrame:
    """Return the latest error log entries for a procedure."""
    log = Store(spark, data_dir, store_dir).read(ERROR_LOG)
    return (
        log.filter(collated("procedimiento") == procedure)
        .orderBy(desc("id_log"))
        .limit(top)
    )


def error_log_daily_summary(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the entry count, deadlock count and maximum attempts by day, procedure and level.

    To keep names consistent across days, each procedure and level uses the spelling variant that
    sorts first in the entire log.
    """
    log = Store(spark, data_dir, store_dir).read(ERROR_LOG)
    text_columns = ("procedimiento", "nivel")
    variant_stats = log.groupBy(
        to_date("fecha_hora").alias("log_day"), *text_columns
    ).agg(
        count("*").alias("entries"),
        count_if(col("estado_sql") == DEADLOCK_STATE).alias("deadlocks"),
        F.max("intentos").alias("max_intentos"),
    )
    [variant_stats] = with_text_keys(text_columns, materialize(variant_stats))
    summary = variant_stats.groupBy(
        "log_day", *(f"{column}_key" for column in text_columns)
    ).agg(
        F.sum("entries").alias("entries"),
        F.sum("deadlocks").alias("deadlocks"),
        F.max("max_intentos").alias("max_intentos"),
    )
    for column in text_columns:
        canonical_names = variant_stats.groupBy(f"{column}_key").agg(
            F.min(column).alias(column)
        )
        summary = lookup_join(summary, canonical_names, f"{column}_key")
    return summary.select(
        "log_day", *text_columns, "entries", "deadlocks", "max_intentos"
    )
