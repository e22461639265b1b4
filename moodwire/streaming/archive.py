"""Exactly-once archiving of the comment stream, with a crash simulation to verify recovery."""

import logging

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from moodwire.schemas import OBSERVATION_SCHEMA
from moodwire.sources.tables import stream_table
from moodwire.stores.batches import BatchId, BatchTable
from moodwire.streaming.job import StreamJob
from moodwire.workspace import resolve_job_dir

log = logging.getLogger(__name__)


class Archiver(StreamJob):
    """Appends every observation to the archive exactly once."""

    name = "archiver"

    def __init__(self, spark: SparkSession, home: str):
        super().__init__(spark, home)
        self.archive = BatchTable(spark, f"{home}/archive", OBSERVATION_SCHEMA)

    def store(self, rows: DataFrame, batch: BatchId) -> None:
        self.archive.append(rows, batch)


def archive_comments(
    spark: SparkSession, data_dir: str, home: str, every: float | None = None
) -> None:
    """Append comments collected since the last run to the archive under ``home``."""
    Archiver(spark, home).run(
        stream_table(spark, data_dir, "raw_comments"), every=every
    )


class InjectedFailure(Exception):
    """Simulates a crash after a batch is written but before it is committed to the checkpoint."""


class _FaultInjectingArchiver(Archiver):
    def __init__(self, spark: SparkSession, home: str, stop_after: int):
        super().__init__(spark, home)
        self._stop_after = stop_after
        self.has_stopped = False

    def store(self, rows: DataFrame, batch: BatchId) -> None:
        super().store(rows, batch)
        if batch.number == self._stop_after:
            self.has_stopped = True
            raise InjectedFailure(
                f"batch {batch.number} is written but not recorded as done"
            )


def simulate_crash_recovery(
    observations: DataFrame, home: str, stop_after: int
) -> DataFrame:
    """Archive a stream, crash after writing batch ``stop_after``, restart and return the archive."""
    spark = observations.sparkSession
    first_run = _FaultInjectingArchiver(spark, home, stop_after)
    try:
        first_run.run(observations)
    except StreamingQueryException:
        if not first_run.has_stopped:
            raise
        log.info("stopped after writing batch %d; starting again", stop_after)
    second_run = Archiver(spark, home)
    second_run.run(observations)
    return second_run.archive.read()


def stream_resume(
    spark: SparkSession, data_dir: str, home: str | None = None, stop_after: int = 0
) -> DataFrame:
    """Archive the comment stream, recovering from a mid-batch crash without loss or duplicates.

    Progress is tracked per file, so late-arriving files are still archived. A file is never split
    across batches.
    """
    observations = stream_table(spark, data_dir, "raw_comments")
    return simulate_crash_recovery(
        observations, resolve_job_dir(spark, home), stop_after
    )
