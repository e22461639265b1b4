"""Monitor whether each article in the feed is downloaded within its deadline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    unix_micros,
)

from moodwire.analytics.crawl import HTTP_OK
from moodwire.functions.time import MINUTE, elapsed_micros
from moodwire.operators.ranking import latest_per_key
from moodwire.schemas import INT, LONG, STRING, TIMESTAMP, build_schema
from moodwire.sources.feeds import parse_polls
from moodwire.sources.tables import stream_table
from moodwire.stores.batches import BatchId
from moodwire.stores.keyed import StreamTable
from moodwire.streaming.job import StreamJob
from moodwire.workspace import cached, resolve_job_dir

_OUTCOME_SCHEMA = build_schema(
    poll_id=LONG,
    item_no=INT,
    article_url=STRING,
    fetch_id=LONG,
    delay_micros=LONG,
    polled_at=TIMESTAMP,
)


class FetchMonitor(StreamJob):
    """Joins the poll and page streams, whose files may arrive in any order.

    Each entry is immediately stored as unfetched, then upserted whenever a download with a shorter
    delay arrives. No watermark is set, since it would drop late-arriving files, so the join state
    retains the URLs and timestamps of all polls and downloads, but not their document bodies.

    The join key is salted to reduce skew from retry storms: downloads are hashed into
    ``num_salt_buckets`` buckets and each poll is replicated to all of them.
    """

    name = "fetch_watch"

    def __init__(
        self,
        spark: SparkSession,
        home: str,
        deadline: int = 10 * MINUTE,
        num_salt_buckets: int = 8,
    ):
        super().__init__(spark, home)
        self.deadline = deadline
        self.lanes = num_salt_buckets
        self._table = StreamTable(
            spark, f"{home}/fetch_outcomes", _OUTCOME_SCHEMA, ["poll_id", "item_no"]
        )

    def prepare(self, polls: DataFrame, pages: DataFrame) -> DataFrame:
        poll_links = parse_polls(polls).select(
            "poll_id", "polled_at", col("entries.article_url").alias("links")
        )
        salt = pmod(F.hash("fetch_id"), lit(self.lanes)).alias("lane")
        downloads = pages.filter(col("http_status") == HTTP_OK).select(
            "poll_id", salt, "url", "fetch_id", "fetched_at"
        )
        on_time_downloads = (
            poll_links.withColumn(
                "lane", explode(sequence(lit(0), lit(self.lanes - 1)))
            )
            .join(downloads, ["poll_id", "lane"])
            .withColumn("delay_micros", elapsed_micros("polled_at", "fetched_at"))
            .filter(col("delay_micros").between(0, self.deadline))
        )
        return (
            on_time_downloads.unionByName(poll_links, allowMissingColumns=True)
            .select("*", posexplode("links").alias("place", "article_url"))
            .filter(col("article_url") == coalesce("url", "article_url"))
            .withColumn("item_no", col("place") + 1)
            .select(*_OUTCOME_SCHEMA.names)
        )

    def store(self, rows: DataFrame, batch: BatchId) -> None:
        # Upserts keep the highest version, so invert the delay and fetch id to prefer the lowest.
        version_columns = {
            "is_fetched": col("fetch_id").isNotNull().cast("int"),
            "promptness": coalesce(bitwise_not("delay_micros"), lit(0)),
            "precedence": coalesce(bitwise_not("fetch_id"), lit(0)),
        }
        order_by = list(version_columns)
        with cached(
            latest_per_key(
                rows.withColumns(version_columns), self._table.keys, order_by
            )
        ) as best_outcomes:
            self._table.upsert(best_outcomes, batch, order_by)

    def outcomes(self, streams_ended: bool = False) -> DataFrame:
        """Return each feed entry with its earliest on-time download, if any.

        An entry without one is marked overdue once the streams have ended, or once another entry's
        download shows that event time has passed its deadline.
        """
        entries = self._table.read()
        polled_at_micros = unix_micros("polled_at")
        is_overdue = col("fetch_id").isNull()
        if not streams_ended:
            max_event_time = entries.agg(
                F.max(polled_at_micros + col("delay_micros"))
            ).first()[0]
            is_overdue &= (
                polled_at_micros + self.deadline < lit(max_event_time)
            ).eqNullSafe(True)
        return entries.withColumn("overdue", is_overdue).drop("polled_at")


def stream_feed_page_join(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    every: float | None = None,
) -> DataFrame:
    """Join the feed entry and download streams, flagging entries not fetched within 10 minutes."""
    job = FetchMonitor(spark, resolve_job_dir(spark, home))
    streams = (
        stream_table(spark, data_dir, name) for name in ("feed_polls", "article_pages")
    )
    job.run(*streams, every=every)
    return job.outcomes(streams_ended=True)
