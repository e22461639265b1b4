"""Shared infrastructure for streaming jobs: triggers, checkpointing and idempotent batch writes."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable
from contextlib import ExitStack
from time import monotonic

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from moodwire.session import recommended_settings
from moodwire.stores.batches import BatchId

log = logging.getLogger(__name__)


class StreamJob(ABC):
    """Base class for streaming jobs that write micro-batches to tables under ``home``.

    Spark commits a batch only after ``store`` returns, and replays an uncommitted batch on restart.
    Tables skip batches they already contain and can be read as they were before a given batch, so
    a job can crash between any two writes without losing or duplicating rows.
    """

    name: str
    output_mode = "append"

    def __init__(self, spark: SparkSession, home: str):
        self.spark = spark
        self.home = home

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, which may use Spark's state store."""
        return streams[0]

    @abstractmethod
    def store(self, rows: DataFrame, batch: BatchId) -> None:
        """Write one micro-batch. Stateful jobs must evaluate ``rows`` even for a replayed batch."""

    def start(self, *streams: DataFrame, every: float | None = None) -> StreamingQuery:
        """Start the query with a trigger interval of ``every`` seconds.

        If ``every`` is None, process all available input and then stop.
        """
        interval_trigger = {"processingTime": f"{every} seconds"}
        trigger = {"availableNow": True} if every is None else interval_trigger
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.home}/progress/{self.name}")
            .trigger(**trigger)
            .foreachBatch(self._on_batch)
        )
        with recommended_settings(self.spark):
            return writer.start()

    def run(self, *streams: DataFrame, every: float | None = None) -> None:
        """Start the job and block until it terminates or is interrupted."""
        query = self.start(*streams, every=every)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _on_batch(self, rows: DataFrame, batch_number: int) -> None:
        # A new checkpoint resets batch numbers but also changes the query id, so the pair is unique.
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        start_time = monotonic()
        self.store(rows, BatchId(query_id or self.name, batch_number))
        log.info(
            "%s stored batch %d in %.1f seconds",
            self.name,
            batch_number,
            monotonic() - start_time,
        )


def run_chained_streams(
    start_upstream: Callable[[], StreamingQuery],
    start_downstream: Callable[[], StreamingQuery],
) -> None:
    """Run two chained queries until the upstream one terminates and the downstream one catches up.

    If either query fails, the other is stopped and the exception is propagated.
    """
    with ExitStack() as stack:
        downstream_query = start_downstream()
        stack.callback(downstream_query.stop)
        upstream_query = start_upstream()
        stack.callback(upstream_query.stop)
        while downstream_query.isActive and not upstream_query.awaitTermination(1):
            pass
        downstream_query.processAllAvailable()
