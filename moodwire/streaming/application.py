"""The end-to-end application, which runs the collector and the dashboard concurrently."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from moodwire.models.saved import DEPLOYED, ModelChoice
from moodwire.plans.dashboard import merge_into_snapshot
from moodwire.plans.loads import seed_master, seed_processed
from moodwire.schemas import MASTER_SCHEMA, STRING, build_schema
from moodwire.settings import FIXED_CLOCK
from moodwire.sources.snapshots import snapshot_scan
from moodwire.stores.batches import BatchId, BatchTable, empty_dataframe
from moodwire.stores.warehouse import Warehouse
from moodwire.streaming.ingest import read_crawl_streams, build_folder_collector
from moodwire.streaming.job import run_chained_streams
from moodwire.streaming.tallies import REFRESH_SECONDS, LiveDashboard
from moodwire.workspace import resolve_job_dir, run_concurrently


class DashboardRefresher(LiveDashboard):
    """A live dashboard that starts from the CSV snapshot and keeps it up to date."""

    name = "refresher"

    def __init__(self, spark: SparkSession, home: str):
        super().__init__(spark, home)
        self._initial = BatchTable(
            spark,
            f"{home}/initial_snapshot",
            build_schema(build_schema(seq=STRING), MASTER_SCHEMA),
        )

    def load_snapshot(self, saved_records: DataFrame) -> DataFrame:
        """Return the first run's snapshot as a stream of writes that any other write supersedes."""
        if not self._initial.exists():
            records = self.dashboard.load(saved_records)
            comments = merge_into_snapshot(
                records, empty_dataframe(self.spark, MASTER_SCHEMA)
            )
            self._initial.append(
                comments.withColumns({"seq": lit(""), "created_at": lit(None)})
            )
        return self._initial.follow()

    def keep(self, comments: DataFrame, batch: BatchId) -> None:
        self.dashboard.amend(comments, batch)


def live_application(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    model: ModelChoice = DEPLOYED,
    clock: datetime | None = FIXED_CLOCK,
    every: float | None = None,
) -> DataFrame:
    """Collect, label and store comments while continuously republishing the dashboard."""
    home = resolve_job_dir(spark, home)
    warehouse = Warehouse(spark, home)
    refresher = DashboardRefresher(spark, home)
    collector, snapshot, *_ = run_concurrently(
        spark,
        lambda: build_folder_collector(spark, data_dir, home, model, clock),
        lambda: refresher.load_snapshot(snapshot_scan(spark, data_dir)),
        lambda: seed_master(warehouse, data_dir),
        lambda: seed_processed(warehouse, data_dir),
    )
    writes = warehouse.master.follow_writes().unionByName(snapshot)
    run_chained_streams(
        lambda: collector.start(*read_crawl_streams(spark, data_dir), every=every),
        lambda: refresher.start(writes, every=0 if every is None else REFRESH_SECONDS),
    )
    return refresher.dashboard.entries()
