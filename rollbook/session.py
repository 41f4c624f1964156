"""Spark session configuration required by the jobs."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Joins rely on adaptive query execution to split skewed partitions. Account rows are narrow and
# rows sharing a hot key compress very well, so with Spark's default thresholds one task would
# receive many millions of rows before its partition was considered skewed.
DEFAULT_SETTINGS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4MB",
}

# These can only be set at session startup. The last three reduce per-query overhead.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

GROUP_ROWS_SETTING = "spark.rollbook.groupRows"
DEFAULT_GROUP_ROWS = 100_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a Spark session configured for the jobs. `master` defaults to the launcher's value."""
    builder = SparkSession.builder.appName("rollbook")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    for name, value in DEFAULT_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    set_utc_timezone(spark)
    return spark


def set_utc_timezone(spark: SparkSession) -> None:
    """Set the session time zone to UTC.

    Wall-clock columns store UTC, so casts to and from instants must not shift them. This is the
    only setting that jobs do not restore in a caller-provided session.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


@contextmanager
def temporary_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a Spark setting within a `with` block and restore it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def group_rows(spark: SparkSession) -> int:
    """Return the row count above which a group is split across multiple tasks."""
    max_rows = int(spark.conf.get(GROUP_ROWS_SETTING, str(DEFAULT_GROUP_ROWS)))
    if max_rows < 1:
        raise ValueError(f"{GROUP_ROWS_SETTING} must be positive, not {max_rows}")
    return max_rows
