"""Sessionize each article's new comments into bursts separated by inactivity gaps."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, desc, lit, when

from moodwire.functions.text import is_non_empty
from moodwire.functions.time import HOUR, elapsed_micros, period_index
from moodwire.operators.ranking import latest_per_key
from moodwire.operators.sizing import broadcast_if_small
from moodwire.schemas import INT, LONG, STRING, TIMESTAMP, build_schema
from moodwire.sources.tables import stream_table
from moodwire.stores.batches import BatchId, BatchTable, empty_dataframe
from moodwire.stores.keyed import StreamTable, filter_by_keys
from moodwire.streaming.job import StreamJob
from moodwire.streaming.state import signed_changes, standing_rows
from moodwire.workspace import cached, resolve_job_dir, run_concurrently

BURST_SCHEMA = build_schema(
    article_url=STRING, burst_start=TIMESTAMP, burst_end=TIMESTAMP, comments=LONG
)

_FIRST_OBSERVATION_SCHEMA = build_schema(
    seq=LONG, article_url=STRING, created_at=TIMESTAMP, sign=INT
)


def merge_bursts(
    stored_bursts: DataFrame, comments: DataFrame, gap_micros: int
) -> DataFrame:
    """Merge new comments into stored bursts. A burst merged into another gets ``comments = 0``.

    Comments in the same time bucket of length ``gap_micros`` always share a burst, so they are
    pre-aggregated. This limits the window to a row or two per bucket, even for a hot article.
    """
    buckets = comments.groupBy(
        "article_url", period_index("created_at", gap_micros)
    ).agg(
        F.min("created_at").alias("burst_start"),
        F.max("created_at").alias("burst_end"),
        count("*").alias("comments"),
    )
    intervals = stored_bursts.withColumn("is_stored", lit(True)).unionByName(
        buckets.select(*BURST_SCHEMA.names, lit(False).alias("is_stored"))
    )
    article_window = Window.partitionBy("article_url").orderBy(
        "burst_start", desc("is_stored")
    )
    previous_end = F.max("burst_end").over(
        article_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    burst_window = Window.partitionBy("article_url", "burst_no")
    return (
        intervals.withColumn(
            "opens",
            coalesce(
                elapsed_micros(previous_end, "burst_start") > gap_micros, lit(True)
            ),
        )
        .withColumn("burst_no", count_if("opens").over(article_window))
        .withColumns(
            {
                "burst_end": F.max("burst_end").over(burst_window),
                "comments": when(
                    col("opens"), F.sum("comments").over(burst_window)
                ).otherwise(0),
            }
        )
        .filter(col("opens") | col("is_stored"))
        .select(*BURST_SCHEMA.names)
    )


class ConversationSessionizer(StreamJob):
    """Maintains each article's bursts from observations that may arrive out of order.

    Spark's session windows require a watermark, which would drop a late comment that connects two
    bursts. If an earlier observation of a known comment arrives, retracting the previous one may
    split its burst, so that article's bursts are rebuilt from its first observations.
    """

    name = "conversations"

    def __init__(self, spark: SparkSession, home: str, gap_micros: int = 2 * HOUR):
        super().__init__(spark, home)
        self.quiet = gap_micros
        self._firsts = BatchTable(
            spark, f"{home}/first_sightings", _FIRST_OBSERVATION_SCHEMA
        )
        self._table = StreamTable(
            spark, f"{home}/bursts", BURST_SCHEMA, ["article_url", "burst_start"]
        )

    def prepare(self, observations: DataFrame) -> DataFrame:
        valid_observations = observations.filter(is_non_empty("id")).select(
            "id", "seq", "article_url", "created_at"
        )
        return signed_changes(valid_observations, min).drop("id").dropna()

    def store(self, rows: DataFrame, batch: BatchId) -> None:
        with cached(rows) as changes:
            bursts = self._changed_bursts(changes, batch)
            run_concurrently(
                self.spark,
                lambda: self._table.upsert(bursts, batch),
                lambda: self._firsts.append(
                    changes.sortWithinPartitions("article_url"), batch
                ),
            )

    def _changed_bursts(self, changes: DataFrame, batch: BatchId) -> DataFrame:
        stored_bursts = self._table.lookup(changes, "article_url", batch).filter(
            col("comments") > 0
        )
        merged = merge_bursts(stored_bursts, changes, self.quiet)
        stale_articles = (
            changes.filter(col("sign") < 0).select("article_url").distinct()
        )
        if stale_articles.isEmpty():
            return merged
        history = filter_by_keys(
            stale_articles, "article_url", self._firsts.read(batch).unionByName(changes)
        )
        rebuilt = merge_bursts(
            empty_dataframe(self.spark, BURST_SCHEMA),
            standing_rows(history),
            self.quiet,
        )
        stale_keys = broadcast_if_small(stale_articles)
        tombstones = stored_bursts.join(stale_keys, "article_url", "semi").withColumn(
            "comments", lit(0)
        )
        replacements = latest_per_key(
            rebuilt.unionByName(tombstones), self._table.keys, ["comments"]
        )
        return merged.join(stale_keys, "article_url", "anti").unionByName(replacements)

    def bursts(self) -> DataFrame:
        """Return all current bursts, including those still open."""
        return self._table.read().filter(col("comments") > 0)


def stream_conversations(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    every: float | None = None,
) -> DataFrame:
    """Group each article's newly observed comments into bursts, splitting on gaps over two hours."""
    job = ConversationSessionizer(spark, resolve_job_dir(spark, home))
    job.run(stream_table(spark, data_dir, "raw_comments"), every=every)
    return job.bursts()
