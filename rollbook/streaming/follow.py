"""Commit micro-batches to the store with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from rollbook.operators.intake import filter_new_requests
from rollbook.sources.scratch import materialize_to_parquet
from rollbook.sources.store import Draft, Store


def run_available_now(store: Store, job: str, writer: DataStreamWriter) -> None:
    """Process all available files and stop. The checkpoint is kept in the store directory."""
    checkpoint_dir = f"{store.stream_folder(job)}/progress"
    query = (
        writer.option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def commit_micro_batches(
    store: Store,
    job: str,
    stream: DataFrame,
    apply_batch: Callable[[Draft, DataFrame], None],
) -> None:
    """Apply each micro-batch of the stream as one commit.

    The batch ID is committed with its writes, so if Spark replays the last batch after a restart,
    it is detected and skipped. Apply filters to the stream: filters on a batch are not pushed
    down to the file scan.
    """
    last_batch_key = f"last_batch:{job}"

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= store.current.marks.get(last_batch_key, -1):
            return
        with store.commit(job) as draft:
            apply_batch(draft, batch)
            draft.marks[last_batch_key] = batch_id

    run_available_now(store, job, stream.writeStream.foreachBatch(commit_batch))


def deduplicate_across_batches(draft: Draft, df: DataFrame, key: str) -> DataFrame:
    """Return the distinct rows this job hasn't processed yet, and record them as processed.

    The rows are materialized so that Spark knows their size and can broadcast a small batch when
    joining it to stored tables.
    """
    return filter_new_requests(draft, materialize_to_parquet(df.distinct())[0], key)
