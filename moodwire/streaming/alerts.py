"""Alert once per article when its comments become mostly negative."""

import logging
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, struct, when

from moodwire.functions.text import is_non_empty
from moodwire.operators.windows import SkewAwareWindows
from moodwire.schemas import INT, LONG, STRING, TIMESTAMP, build_schema
from moodwire.sources.tables import stream_table
from moodwire.stores.batches import BatchId, BatchTable
from moodwire.stores.keyed import KeyedTable, StreamTable, filter_by_keys
from moodwire.streaming.job import StreamJob
from moodwire.streaming.state import signed_changes, standing_rows
from moodwire.workspace import (
    cached,
    checkpoint_dataframe,
    resolve_job_dir,
    run_concurrently,
)

log = logging.getLogger(__name__)

ALERT_SCHEMA = build_schema(
    article_url=STRING, seq=LONG, created_at=TIMESTAMP, comments=LONG, negatives=LONG
)

_FIRST_WRITE_SCHEMA = build_schema(
    article_url=STRING, seq=LONG, created_at=TIMESTAMP, negatives=LONG, sign=INT
)
_ARTICLE_STATE_SCHEMA = build_schema(
    article_url=STRING, seq=LONG, comments=LONG, negatives=LONG, alerts=LONG
)
_COUNTER_COLUMNS = ("comments", "negatives", "alerts")


def _to_counter_increments(writes: DataFrame) -> DataFrame:
    return writes.drop("sign").withColumns({"comments": lit(1), "alerts": lit(0)})


class NegativeAlerts(StreamJob):
    """Alerts on negative sentiment, counting each comment's first write in ``seq`` order.

    An alert fires on the first write after which an article has at least ``min_comments`` comments
    and at least ``min_share`` of them are negative. Later writes neither repeat nor retract it. If
    an earlier write arrives late, the article's counts are recomputed and its alert is corrected.
    """

    name = "negative_alerts"

    def __init__(
        self,
        spark: SparkSession,
        home: str,
        min_comments: int = 5,
        min_share: Fraction = Fraction(3, 5),
    ):
        super().__init__(spark, home)
        self.counted = BatchTable(spark, f"{home}/first_writes", _FIRST_WRITE_SCHEMA)
        self.standings = StreamTable(
            spark, f"{home}/article_standings", _ARTICLE_STATE_SCHEMA, ["article_url"]
        )
        self._alerts = KeyedTable(
            spark, f"{home}/negative_alerts", ALERT_SCHEMA, ["article_url"]
        )
        self._is_alarming = (col("comments") >= min_comments) & (
            col("negatives") * min_share.denominator
            >= col("comments") * min_share.numerator
        )

    def prepare(self, writes: DataFrame) -> DataFrame:
        negatives = (
            col("sentiment").eqNullSafe("negative").cast("bigint").alias("negatives")
        )
        valid_writes = writes.filter(is_non_empty("id")).select(
            "id", "article_url", "seq", "created_at", negatives
        )
        return signed_changes(valid_writes, min).drop("id").dropna(subset="article_url")

    def store(self, rows: DataFrame, batch: BatchId) -> None:
        with cached(rows) as changes, cached(
            self._per_article(changes, batch)
        ) as article_states:
            alert_updates = article_states.filter(
                col("alert").isNotNull() | col("had_alert")
            )
            run_concurrently(
                self.spark,
                lambda: self._alerts.upsert(
                    alert_updates.select("article_url", "alert.*"), batch
                ),
                lambda: self.standings.upsert(article_states, batch),
                lambda: self.counted.append(
                    changes.sortWithinPartitions("article_url"), batch
                ),
            )

    def alerts(self) -> DataFrame:
        """Return the current alerts, with corrections applied."""
        return self._alerts.read().dropna(subset="seq")

    def _per_article(self, changes: DataFrame, batch: BatchId) -> DataFrame:
        """Return each affected article's updated state and the ``alert`` to emit, if any."""
        increments = self._steps(changes, batch)
        windows = SkewAwareWindows(increments, ["article_url"], col("seq"))
        running_totals = windows.add(
            increments, running={name: col(name) for name in _COUNTER_COLUMNS}
        )
        alert = when(
            self._is_alarming & (col("alerts") == 0), struct(*ALERT_SCHEMA.names[1:])
        )
        return running_totals.groupBy("article_url").agg(
            *(
                F.max(name).alias(name)
                for name in ("seq", "comments", "negatives", "had_alert")
            ),
            F.max(greatest("alerts", self._is_alarming.cast("bigint"))).alias("alerts"),
            F.min(alert).alias("alert"),
        )

    def _steps(self, changes: DataFrame, batch: BatchId) -> DataFrame:
        """Return each article's stored state plus the counter increments for its new writes.

        Articles with out-of-order writes are reset to zero and have all their writes replayed.
        """
        previous_state = checkpoint_dataframe(
            self.standings.lookup(changes, "article_url", before=batch)
        )
        increments = previous_state.withColumn("had_alert", lit(False)).unionByName(
            _to_counter_increments(changes), True
        )
        earliest = changes.groupBy("article_url").agg(F.min("seq").alias("earliest"))
        stale_articles = previous_state.join(earliest, "article_url").filter(
            col("earliest") <= col("seq")
        )
        if not (stale_count := stale_articles.count()):
            return increments
        log.warning(
            "%d articles got a write out of order; counting them anew", stale_count
        )
        history = self.counted.read(before=batch).unionByName(changes)
        reset_state = stale_articles.select(
            "article_url",
            lit(-(2**63)).alias("seq"),
            (col("alerts") > 0).alias("had_alert"),
            *(lit(0).alias(name) for name in _COUNTER_COLUMNS),
        )
        replayed = _to_counter_increments(
            standing_rows(filter_by_keys(stale_articles, "article_url", history))
        )
        in_order = increments.join(
            stale_articles.select("article_url"), "article_url", "anti"
        )
        return checkpoint_dataframe(
            in_order.unionByName(reset_state, True).unionByName(replayed, True)
        )


def stream_negative_alerts(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    every: float | None = None,
) -> DataFrame:
    """Alert once per article when it has at least five comments and at least 60% are negative."""
    job = NegativeAlerts(spark, resolve_job_dir(spark, home))
    job.run(stream_table(spark, data_dir, "master_log"), every=every)
    return job.alerts()
