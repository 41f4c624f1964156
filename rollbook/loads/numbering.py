"""Auto-increment id assignment for user batches that may include explicit ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, isnull, lit

from rollbook.operators.intake import filter_new_requests
from rollbook.operators.timeline import ChunkedWindow, max_before, sum_before
from rollbook.operators.writes import get_max_id, retire_ids
from rollbook.sources.scratch import materialize
from rollbook.sources.store import Draft, Store
from rollbook.sources.tables import USER_BATCH, USERS


def assign_auto_increment_ids(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Assign auto-increment ids to a batch and persist the counter for the next batch.

    Rows without an explicit id (`wanted_id`) get the next counter value. An explicit id is used
    as is, and advances the counter if it exceeds the current value.
    """
    store = Store(spark, data_dir, store_dir)
    with store.commit("assign_auto_increment_ids", USER_BATCH) as commit:
        return auto_increment_ids(
            commit, filter_new_requests(commit, commit.read(USER_BATCH))
        )


def auto_increment_ids(commit: Draft, batch: DataFrame) -> DataFrame:
    """Return `id_usuario` and `is_generated` for each `seq`, and persist the counter."""
    counter = get_max_id(commit, USERS)
    df = batch.selectExpr("seq", "nullif(wanted_id, 0) AS wanted_id").distinct()
    # The counter always equals the number of ids generated so far plus an offset, which an explicit
    # id can only increase. A running count and a running maximum therefore avoid a sequential loop.
    window = ChunkedWindow(batch, [], ["seq"])
    df = window.scan(df, generated=sum_before(isnull("wanted_id")))
    df = window.scan(df, offset=max_before(expr("greatest(wanted_id, 0) - generated")))
    next_id = greatest("offset", lit(counter)) + col("generated") + 1
    with_ids = materialize(
        df.select(
            "seq",
            coalesce("wanted_id", next_id).alias("id_usuario"),
            isnull("wanted_id").alias("is_generated"),
        )
    )
    max_id = with_ids.agg(F.max("id_usuario")).first()[0]
    retire_ids(commit, USERS, max(counter, max_id or 0))
    return with_ids
