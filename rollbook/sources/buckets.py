"""Spark bucketing for path-based Parquet datasets.

Spark only supports bucketing for catalog tables, so a directory is temporarily registered as an
external table to write it or to plan a read. Dropping the table leaves the files in place.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class BucketSpec(NamedTuple):
    """The number of buckets and the column to hash and sort by.

    A filter on the column prunes the scan to one bucket. Two tables with the same `number` of
    buckets can be joined on their bucket columns without a shuffle.
    """

    number: int
    column: str

    def write(self, df: DataFrame, path: str) -> None:
        """Write bucketed data to a new directory. AQE splits buckets too large for one task."""
        writer = df.hint("rebalance", *self).write.bucketBy(*self).sortBy(self.column)
        with _temporary_table_name(df.sparkSession) as table_name:
            writer.saveAsTable(table_name, "parquet", path=path)

    def read(self, spark: SparkSession, schema: StructType, path: str) -> DataFrame:
        """Read a bucketed directory created by `write`."""
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        with _temporary_table_name(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet"
                f" CLUSTERED BY ({self.column}) SORTED BY ({self.column})"
                f" INTO {self.number} BUCKETS LOCATION '{location}'"
            )
            return spark.table(table_name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"rollbook_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
