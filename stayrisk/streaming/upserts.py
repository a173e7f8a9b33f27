"""Write a stream to a keyed table in micro-batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from stayrisk.sources.folders import Folder


def process_available_batches(
    stream_df: DataFrame, folder: Folder, write_batch: Callable[[DataFrame], None]
) -> None:
    """Process all data that has arrived since the last checkpoint in ``folder``, then stop.

    The last batch is replayed after a failure, so ``write_batch`` must be idempotent (an upsert, for example).
    """
    query = (
        stream_df.writeStream.option("checkpointLocation", (folder / "progress").path)
        .foreachBatch(lambda batch_df, _: write_batch(batch_df))
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
