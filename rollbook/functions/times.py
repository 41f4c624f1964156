"""Conversions between instants and UTC wall-clock times. Assumes a UTC session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import lit, timestamp_add, unix_micros

from rollbook.functions.text import as_column

# A fixed current time keeps reruns deterministic. Pass `now=None` to use the system clock.
DEFAULT_NOW = "2025-10-17 12:00:00"


def resolve_now(now: str | None) -> str:
    """Return `now`, or the current UTC time in whole seconds if it is None. Call once per job."""
    return datetime.now(UTC).strftime("%Y-%m-%d %H:%M:%S") if now is None else now


def to_wall_clock(instant: Column | str) -> Column:
    """Cast an instant to its UTC wall-clock time (`timestamp_ntz`)."""
    return as_column(instant).cast("timestamp_ntz")


def to_instant(time: Column | str) -> Column:
    """Cast a UTC wall-clock time to an instant (`timestamp`)."""
    return as_column(time).cast("timestamp")


def time_literal(time: str) -> Column:
    """Create a `timestamp_ntz` literal from a `yyyy-MM-dd HH:mm:ss` string."""
    return to_wall_clock(lit(time))


def is_in_time_range(instant: Column | str, start: str, end: str) -> Column:
    """Return whether an instant is in an inclusive UTC range. Supports Parquet filter pushdown."""
    return as_column(instant).between(to_instant(lit(start)), to_instant(lit(end)))


def days_before(time: Column, days: Column) -> Column:
    """Subtract `days` from a timestamp, preserving the time of day."""
    return timestamp_add("DAY", -days, time)


def to_epoch_micros(time: Column | str) -> Column:
    """Convert a wall-clock time to epoch microseconds, for ordering and computing durations."""
    return unix_micros(to_instant(time))
