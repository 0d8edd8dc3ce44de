"""Run streaming queries in micro-batches and apply each batch exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from factfold.sources.tables import Table


def drain(
    stream: DataFrame,
    location: str,
    name: str,
    apply_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Process all new data since the last checkpoint with ``apply_batch(batch_df, batch_id)``.

    After a failure, the uncommitted batch is retried with the same rows and batch id.
    """
    query = (
        stream.writeStream.foreachBatch(apply_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{location}/checkpoints/{name}")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def apply_batch_once(table: Table, batch_id: int, load_fn: Callable[..., None]) -> None:
    """Run a non-idempotent load unless this batch is already committed to the table.

    Must be called from within ``foreachBatch``. ``load_fn`` receives the ``progress`` metadata to
    commit with its rows. The progress key includes the query id, because batch ids restart from 0
    with a new checkpoint.
    """
    progress_key = (
        f"batch of {table.spark.sparkContext.getLocalProperty('sql.streaming.queryId')}"
    )
    if table.progress().get(progress_key, -1) < batch_id:
        load_fn(progress={progress_key: batch_id})
