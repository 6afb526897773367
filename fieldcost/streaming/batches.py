"""Helpers for checkpointed micro-batch processing with `foreachBatch`."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from fieldcost.scale.staging import scratch_scope

_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"


def for_each_batch(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame], object],
    checkpoint: str,
    interval: str | None = None,
) -> None:
    """Process new data since `checkpoint` and stop, or run indefinitely every `interval`.

    Delivery is at-least-once: a batch that was interrupted is replayed on restart.
    """

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        with scratch_scope():
            batch_handler(batch)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
        .awaitTermination()
    )


@contextmanager
def planned_adaptively(batch: DataFrame) -> Iterator[None]:
    """Temporarily enable adaptive query execution (AQE) in a micro-batch's session.

    Spark disables AQE in a stateful stream's private session, and then ignores `rebalance` hints.
    The batch itself is already planned, so its state partitioning is unaffected.
    """
    conf = batch.sparkSession.conf
    previous_value = conf.get(_AQE_ENABLED_KEY)
    conf.set(_AQE_ENABLED_KEY, True)
    try:
        yield
    finally:
        conf.set(_AQE_ENABLED_KEY, previous_value)
