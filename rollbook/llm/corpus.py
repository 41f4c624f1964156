"""Shared helpers for reading documents, so operators handle invalid rows consistently."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit, make_valid_utf8, struct

from rollbook.operators.joins import lookup_join
from rollbook.sources.deliveries import delivery_path
from rollbook.sources.scratch import materialize_to_parquet


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet in the data directory."""
    return spark.read.parquet(delivery_path(data_dir, name))


def valid_text() -> Column:
    """Return the `text` column with invalid UTF-8 sequences replaced by U+FFFD."""
    return make_valid_utf8(col("text").cast("string"))


def select_texts(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and `text` as valid UTF-8, replacing null text with an empty string."""
    text = coalesce(valid_text(), lit("")).alias("text")
    return documents.select(col("doc_id").cast("long"), text)


def deduplicate_by_id(df: DataFrame) -> DataFrame:
    """Deduplicate on the first column, for operators that require a unique, non-null id.

    Rows with a null id are dropped. For duplicate ids, the maximum row is kept, compared column by
    column. Only the ids are shuffled unless there are duplicates.
    """
    key = df.columns[0]
    df = df.filter(col(key).isNotNull())
    duplicate_ids, count = materialize_to_parquet(
        df.groupBy(key).count().filter("count > 1").select(key)
    )
    if not count:
        return df
    max_rows = (
        lookup_join(df, duplicate_ids, key, "left_semi")
        .groupBy(key)
        .agg(F.max(struct(*df.columns)).alias("row"))
    )
    return lookup_join(df, duplicate_ids, key, "left_anti").unionByName(
        max_rows.select("row.*")
    )


def is_held_out(num_folds: int) -> Column:
    """Return whether `doc_id` is null or hashes to the holdout fold, one of `num_folds`."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % num_folds
    return coalesce(fold == 0, lit(True))
