"""Login reports. Timestamps are UTC, and both range bounds are inclusive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, date_add, expr, hll_sketch_agg, to_date

from rollbook.functions.status import STATUSES, status_of
from rollbook.functions.times import to_wall_clock
from rollbook.operators.accounts import join_accounts
from rollbook.operators.text_keys import merge_spellings
from rollbook.plans.access import read_credentials_by_login
from rollbook.sources.store import Store
from rollbook.sources.tables import ACCOUNT_CHANGES, CREDENTIALS, USERS

# A day is considered busy for a status when its last-login count exceeds this threshold.
BUSY_DAY_LOGINS = 273

# HLL sketches with 2**14 registers have a standard error of 0.8%.
_SKETCH_BITS = 14


def sessions_between(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    start: str = "2025-05-15 04:24:00",
    end: str = "2025-05-15 06:25:00",
) -> DataFrame:
    """Return users whose last login falls within a time range."""
    store = Store(spark, data_dir, store_dir)
    accounts = join_accounts(
        store.read(USERS), read_credentials_by_login(store, start, end)
    )
    return accounts.select(
        "nombre", "apellido", to_wall_clock("ultima_sesion").alias("ultima_sesion")
    )


def session_status_counts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    start: str = "2025-05-20 00:00:00",
    end: str = "2025-05-20 23:59:59",
    more_than: int = BUSY_DAY_LOGINS,
) -> DataFrame:
    """Count last logins in a time range by credential status, keeping counts above `more_than`."""
    credentials = read_credentials_by_login(
        Store(spark, data_dir, store_dir), start, end
    )
    variant_counts = credentials.groupBy("estado").count()
    counts = merge_spellings(variant_counts, "estado", credentials=F.sum("count"))
    return counts.filter(col("credentials") > more_than)


def daily_session_status_counts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    more_than: int = BUSY_DAY_LOGINS,
) -> DataFrame:
    """Count last logins by day and catalog status, including zeros, and flag busy days."""
    credentials = Store(spark, data_dir, store_dir).read(CREDENTIALS)
    return (
        credentials.filter("ultima_sesion IS NOT NULL")
        .withColumn("status", status_of("estado"))
        .groupBy(to_date("ultima_sesion").alias("login_day"))
        .agg(*(count_if(col("status") == status).alias(status) for status in STATUSES))
        .unpivot("login_day", list(STATUSES), "estado", "credentials")
        .withColumn("over_threshold", col("credentials") > more_than)
    )


def daily_login_users_approx(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Estimate the distinct users who logged in per day and over a trailing 7-day window.

    The feed is scanned once to build one HLL sketch per day. Each window unions its daily sketches.
    """
    changes = Store(spark, data_dir, store_dir).read(ACCOUNT_CHANGES)
    daily_sketches = (
        changes.filter("kind = 'login' AND id_usuario IS NOT NULL")
        .groupBy(to_date("changed_at").alias("day"))
        .agg(hll_sketch_agg("id_usuario", _SKETCH_BITS).alias("users"))
    )
    return (
        daily_sketches.withColumn("age", expr("explode(sequence(0, 6))"))
        .groupBy(date_add("day", "age").alias("login_day"))
        .agg(
            expr("max(IF(age = 0, hll_sketch_estimate(users), NULL)) AS day_users"),
            expr("hll_sketch_estimate(hll_union_agg(users)) AS week_users"),
        )
        .filter("day_users IS NOT NULL")
    )
