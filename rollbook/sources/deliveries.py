"""Readers for the data directory. Each table is a Parquet file or directory `<name>.parquet`."""

import hashlib
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rollbook.sources.files import HadoopFileSystem, FileVersion
from rollbook.sources.spec import Table, get_table_name


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from the delivered files or has the wrong type."""


def delivery_path(data_dir: str, table: Table | str) -> str:
    """Return the path of a table's Parquet file or directory."""
    return f"{str(data_dir).rstrip('/')}/{get_table_name(table)}.parquet"


def list_delivered_files(
    spark: SparkSession, data_dir: str, table: Table | str
) -> list[FileVersion]:
    """List a table's current data files."""
    return HadoopFileSystem(spark, str(data_dir)).data_files(
        delivery_path(data_dir, table)
    )


def fingerprint(
    spark: SparkSession, data_dir: str, tables: Sequence[Table | str]
) -> str:
    """Return a hash that changes when any file of the tables is added, removed or rewritten."""
    file_listings = [list_delivered_files(spark, data_dir, table) for table in tables]
    return hashlib.sha256(repr(file_listings).encode()).hexdigest()[:32]


def read_files(spark: SparkSession, table: Table, paths: Sequence[str]) -> DataFrame:
    """Read the given files after validating them against the table's declared schema."""
    if not paths:
        return table.empty(spark)
    paths = list(map(_escape_glob, paths))
    _validate_schema(spark.read.parquet(*paths), table)
    return spark.read.schema(table.ddl).parquet(*paths)


def read_delivery(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a delivered table using its declared schema, without schema inference."""
    return spark.read.schema(table.ddl).parquet(delivery_path(data_dir, table))


def validate_delivery_schema(spark: SparkSession, data_dir: str, table: Table) -> None:
    """Raise on a missing or mistyped column. Spark would otherwise read a missing one as nulls."""
    _validate_schema(spark.read.parquet(delivery_path(data_dir, table)), table)


def _validate_schema(df: DataFrame, table: Table) -> None:
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} should be {field.type} but is {actual_types.get(field.name, 'missing')}"
        for field in table.fields
        if actual_types.get(field.name) != field.type
    ]
    if mismatches:
        raise SchemaMismatch(f"{table.name}: {'; '.join(mismatches)}")


def stream_delivery(
    spark: SparkSession, data_dir: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Read a delivered table as a stream using its declared schema."""
    reader = spark.readStream.schema(table.ddl)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The streaming file source only accepts a single file if the path is a glob pattern.
    escaped_dir = _escape_glob(str(data_dir).rstrip("/"))
    return reader.parquet(f"{escaped_dir}/{{{table.name}.parquet}}")


def _escape_glob(path: str) -> str:
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)
