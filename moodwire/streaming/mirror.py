"""Sync a relational database with the processed table that other jobs write."""

from pyspark.sql import DataFrame, SparkSession

from moodwire import settings
from moodwire.sources.tables import get_current_comments
from moodwire.stores.batches import BatchId
from moodwire.stores.keyed import filter_by_keys
from moodwire.stores.relational import Database
from moodwire.stores.warehouse import Warehouse
from moodwire.streaming.job import StreamJob
from moodwire.workspace import cached


class DatabaseMirror(StreamJob):
    """Upserts the current row into a database for every id written to the processed table.

    Upserting the current row rather than the incoming one keeps replayed batches and late-arriving
    versions from overwriting newer data. A database outage blocks only this job.
    """

    def __init__(self, spark: SparkSession, home: str, database: Database):
        super().__init__(spark, home)
        self.name = f"mirror_to_{database.catalog}"
        self.processed = Warehouse(spark, home).processed
        self.database = database

    def store(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        with cached(batch_df) as incoming_df:
            stored_df = filter_by_keys(incoming_df, "id", self.processed.write_log())
            # The stream may read a batch's files just before they become visible in the table.
            self.database.upsert(
                get_current_comments(stored_df.unionByName(incoming_df))
            )


def mirror_processed(
    spark: SparkSession, home: str, url: str | None = None, every: float | None = None
) -> None:
    """Incrementally sync the processed table under ``home`` to a relational database."""
    job = DatabaseMirror(
        spark, home, Database(spark, url or spark.conf.get(settings.JDBC_URL_KEY))
    )
    job.run(job.processed.follow_writes(), every=every)
