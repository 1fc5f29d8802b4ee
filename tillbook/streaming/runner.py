"""Run streaming queries with the ``availableNow`` trigger."""

from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from tillbook.sources.tables import Table

BatchHandler = Callable[[DataFrame, int], object]


def run_available(stream: DataFrame, target: Table, handler: BatchHandler) -> None:
    """Call ``handler`` with each new micro-batch and its ID until all available input is processed.

    Spark can replay the latest batch after a restart, so ``handler`` must be idempotent.
    The checkpoint is stored in the target table's folder to keep the two in sync.
    Exceptions from ``handler`` are re-raised unwrapped.
    """
    errors: list[Exception] = []

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            handler(batch_df, batch_id)
        except Exception as error:
            errors.append(error)
            raise

    query = (
        stream.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", (target.folder / "_progress").path)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    except StreamingQueryException:
        if errors:
            raise errors[0] from None
        raise
    finally:
        query.stop()
