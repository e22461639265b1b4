"""Streaming jobs that label comments and upsert them into the master and processed tables."""

import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from moodwire import settings
from moodwire.models import Labeller
from moodwire.models.saved import DEPLOYED, ModelChoice, open_model
from moodwire.operators.ranking import latest_per_key
from moodwire.plans.loads import seed_master, seed_processed, upsert_labelled
from moodwire.schemas import LONG, MASTER_SCHEMA, STRING, build_schema
from moodwire.settings import FIXED_CLOCK
from moodwire.sources.feeds import explode_entries, parse_polls
from moodwire.sources.pages import (
    EXTRACTION_ORDER_COLUMNS,
    PARSED_PAGE_SCHEMA,
    extract_observations,
    parse_pages,
)
from moodwire.sources.tables import (
    rename_comment_column,
    get_current_comments,
    read_table,
    stream_master_writes,
    stream_table,
)
from moodwire.stores.batches import BatchId, BatchTable
from moodwire.stores.keyed import StreamTable
from moodwire.stores.warehouse import Warehouse, add_stored_at
from moodwire.streaming.job import StreamJob
from moodwire.workspace import cached, resolve_job_dir, run_concurrently

log = logging.getLogger(__name__)

COLLECT_INTERVAL_SECONDS = 20

SAVED_COUNTS_SCHEMA = build_schema(
    article_url=STRING, article_title=STRING, comments=LONG
)

_ID_BYTES = 8


class DualWriteJob(StreamJob):
    """Writes labelled comments to the master table and timestamped ones to the processed table."""

    def __init__(
        self,
        spark: SparkSession,
        home: str,
        model: Labeller,
        clock: datetime | None = None,
    ):
        super().__init__(spark, home)
        self.warehouse = Warehouse(spark, home)
        self.model = model
        self.clock = clock

    def write_both(
        self, latest: DataFrame, order_by: Sequence[str], batch: BatchId
    ) -> None:
        """Upsert one labelled row per id into both stores. The batch fails if either write fails."""
        timestamped = add_stored_at(latest, self.clock).dropna(subset="id")
        run_concurrently(
            self.spark,
            lambda: self.warehouse.master.upsert(latest, batch, order_by),
            lambda: self.warehouse.processed.upsert(timestamped, batch, order_by),
        )


class FanOut(DualWriteJob):
    """Writes a stream of observations to both stores."""

    name = "fan_out"

    def store(self, rows: DataFrame, batch: BatchId) -> None:
        comments = rename_comment_column(rows)
        with cached(
            self.model.label(get_current_comments(comments), "user_comment")
        ) as latest:
            run_concurrently(
                self.spark,
                lambda: self.write_both(latest, ["seq"], batch),
                lambda: self.warehouse.processed.set_aside(comments, self.clock, batch),
            )


class Collector(DualWriteJob):
    """Extracts comments from a stream of pages, logs them and writes them to both stores.

    ``read_polls`` is called on every batch to look up each page's poll. Pages that arrive before
    their poll are parsed and buffered in ``early_pages`` until it appears on the poll stream.
    Per-article comment counts are appended to ``saved_counts`` after both stores are written.
    """

    name = "collector"

    def __init__(
        self,
        spark: SparkSession,
        home: str,
        read_polls: Callable[[], DataFrame],
        model: Labeller,
        clock: datetime | None = None,
    ):
        super().__init__(spark, home, model, clock)
        self.read_polls = read_polls
        self.early_pages = BatchTable(spark, f"{home}/early_pages", PARSED_PAGE_SCHEMA)
        self.saved_counts = BatchTable(
            spark, f"{home}/saved_counts", SAVED_COUNTS_SCHEMA
        )

    def prepare(self, pages: DataFrame, polls: DataFrame) -> DataFrame:
        return pages.unionByName(polls.select("poll_id"), allowMissingColumns=True)

    def store(self, rows: DataFrame, batch: BatchId) -> None:
        is_page = col("fetch_id").isNotNull()
        with (
            cached(parse_pages(rows), eager=False) as parsed,
            cached(
                parse_polls(_filter_by_poll_ids(parsed, self.read_polls())), eager=False
            ) as polls,
        ):
            pages = self._ready_pages(
                parsed.filter(is_page), polls, parsed.filter(~is_page), batch
            )
            comments = rename_comment_column(
                extract_observations(explode_entries(polls), pages)
            )
            with cached(
                self.model.label(comments, "user_comment"), eager=False
            ) as writes:
                self._write(writes, batch)

    def _ready_pages(
        self,
        new_pages: DataFrame,
        known_polls: DataFrame,
        new_polls: DataFrame,
        batch: BatchId,
    ) -> DataFrame:
        """Return new pages whose poll is known, plus buffered pages whose poll has just arrived.

        Unmatched pages are persisted first, so that a retried batch defers the same pages.
        """
        pending_pages = self.early_pages.read_batch(batch)
        if pending_pages is None and _any_poll_missing(new_pages, known_polls):
            unmatched = new_pages.join(known_polls.select("poll_id"), "poll_id", "anti")
            pending_pages = self.early_pages.append(unmatched, batch)
        if pending_pages is not None:
            new_pages = new_pages.join(
                pending_pages.select("fetch_id"), "fetch_id", "anti"
            )
        if not self.early_pages.live_folders(before=batch):
            return new_pages
        return new_pages.unionByName(
            _filter_by_poll_ids(new_polls, self.early_pages.read(before=batch))
        )

    def _write(self, writes: DataFrame, batch: BatchId) -> None:
        log_records = self.warehouse.master.with_versions(
            writes, batch, EXTRACTION_ORDER_COLUMNS
        )
        # Deduplication also materializes the ``writes`` cache before the log append reads it.
        with cached(latest_per_key(writes, ["id"], EXTRACTION_ORDER_COLUMNS)) as latest:
            run_concurrently(
                self.spark,
                lambda: self.write_both(latest, EXTRACTION_ORDER_COLUMNS, batch),
                lambda: self.warehouse.collector_log.append(log_records, batch),
            )
        counts = writes.groupBy("article_url", "article_title").agg(
            count("*").alias("comments")
        )
        self.saved_counts.append(counts, batch)
        log.info("comments saved per article are in %s", self.saved_counts.path)


def _any_poll_missing(pages: DataFrame, polls: DataFrame) -> bool:
    """Return whether any page references a poll missing from ``polls``.

    Partial aggregation means each task shuffles a given poll id only once.
    """
    referenced_ids = pages.select("poll_id", lit(False).alias("is_saved"))
    saved_ids = polls.select("poll_id", lit(True).alias("is_saved"))
    poll_status = (
        referenced_ids.unionByName(saved_ids)
        .groupBy("poll_id")
        .agg(F.max("is_saved").alias("is_saved"))
    )
    return not poll_status.filter(~col("is_saved")).isEmpty()


def _filter_by_poll_ids(keys_df: DataFrame, df: DataFrame) -> DataFrame:
    """Filter ``df`` to the poll ids in ``keys_df``, using their min/max range to prune the scan."""
    min_id, max_id, row_count = keys_df.agg(
        F.min("poll_id"), F.max("poll_id"), count("*")
    ).first()
    can_broadcast = row_count * _ID_BYTES <= settings.get_broadcast_threshold(
        keys_df.sparkSession
    )
    poll_ids = (
        keys_df.select("poll_id")
        .distinct()
        .hint("broadcast" if can_broadcast else "merge")
    )
    return df.filter(col("poll_id").between(min_id, max_id)).join(
        poll_ids, "poll_id", "semi"
    )


class Relabeller(StreamJob):
    """Replays the master log through the live labelling pipeline into a new master table."""

    name = "relabeller"

    def __init__(self, spark: SparkSession, home: str, model: Labeller):
        super().__init__(spark, home)
        self.model = model
        schema = build_schema(MASTER_SCHEMA, previous_sentiment=STRING)
        self.master = StreamTable(spark, f"{home}/replayed_comments", schema, ["id"])

    def store(self, rows: DataFrame, batch: BatchId) -> None:
        writes = rows.withColumnRenamed("sentiment", "previous_sentiment")
        upsert_labelled(self.master, writes, ["seq"], self.model, batch)


def build_folder_collector(
    spark: SparkSession,
    data_dir: str,
    home: str,
    model: ModelChoice,
    clock: datetime | None,
) -> Collector:
    """Build a collector that reads polls from ``data_dir`` and labels with the given model."""
    read_polls = partial(read_table, spark, data_dir, "feed_polls")
    return Collector(spark, home, read_polls, open_model(spark, data_dir, model), clock)


def read_crawl_streams(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Return the page and poll streams that a collector consumes."""
    return [
        stream_table(spark, data_dir, name) for name in ("article_pages", "feed_polls")
    ]


def compare_stores(warehouse: Warehouse) -> DataFrame:
    """Full outer join the two stores on id, returning presence flags and each store's values."""
    master = warehouse.master.read().select(
        "id",
        lit(True).alias("in_master"),
        col("score").alias("master_score"),
        "sentiment",
    )
    processed = warehouse.processed.read().select(
        "id",
        lit(True).alias("in_processed"),
        col("score").alias("processed_score"),
        "stored_at",
    )
    joined = master.join(processed, "id", "full").fillna(False)
    return joined.select(
        "id",
        "in_master",
        "in_processed",
        "master_score",
        "sentiment",
        "processed_score",
        "stored_at",
    )


def collect_and_store(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    model: ModelChoice = DEPLOYED,
    clock: datetime | None = FIXED_CLOCK,
    every: float | None = None,
) -> DataFrame:
    """Extract and label comments from new pages, write both stores, and return the master table."""
    collector = build_folder_collector(
        spark, data_dir, resolve_job_dir(spark, home), model, clock
    )
    collector.run(*read_crawl_streams(spark, data_dir), every=every)
    return collector.warehouse.master.read()


def stream_fanout(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    model: ModelChoice = DEPLOYED,
    clock: datetime | None = FIXED_CLOCK,
    every: float | None = None,
) -> DataFrame:
    """Seed both stores, write each batch of collected comments to them, and compare them by id."""
    home = resolve_job_dir(spark, home)
    warehouse = Warehouse(spark, home)
    labeller, *_ = run_concurrently(
        spark,
        lambda: open_model(spark, data_dir, model),
        lambda: seed_master(warehouse, data_dir),
        lambda: seed_processed(warehouse, data_dir),
    )
    job = FanOut(spark, home, labeller, clock)
    job.run(stream_table(spark, data_dir, "raw_comments"), every=every)
    return compare_stores(warehouse)


def replay_history(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    model: ModelChoice = DEPLOYED,
) -> DataFrame:
    """Relabel the full log into a new master table, keeping old labels in ``previous_sentiment``."""
    job = Relabeller(
        spark, resolve_job_dir(spark, home), open_model(spark, data_dir, model)
    )
    job.run(stream_master_writes(spark, data_dir))
    return job.master.read()
