"""History reports built from the collector's write log."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_date

from moodwire.analytics.audits import daily_defect_counts
from moodwire.analytics.history import VERSIONED_COLUMNS, versions
from moodwire.analytics.trends import daily_rankings
from moodwire.models.saved import DEPLOYED, ModelChoice
from moodwire.settings import FIXED_CLOCK
from moodwire.sources.tables import read_master_history
from moodwire.stores.batches import save_table
from moodwire.streaming.ingest import collect_and_store
from moodwire.workspace import resolve_job_dir, run_concurrently


def _get_row_count_and_days(quality_report: DataFrame) -> tuple[int, set[int]]:
    """Return a log's row count and distinct days from its quality report, avoiding two scans."""
    daily_counts = quality_report.select(
        unix_date("seen_day"), col("writes") + col("repeated_rows")
    )
    counts_by_day = dict(daily_counts.collect())
    return sum(counts_by_day.values()), counts_by_day.keys() - {None}


def live_history(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    model: ModelChoice = DEPLOYED,
    clock: datetime | None = FIXED_CLOCK,
) -> DataFrame:
    """Ingest available data, save the three history reports, and return the comment versions.

    Each version includes the download it first appeared in and the time it was last seen.
    """
    home = resolve_job_dir(spark, home)
    collect_and_store(spark, data_dir, home, model, clock)
    write_log = read_master_history(spark, home)
    row_count, days = _get_row_count_and_days(
        save_table(daily_defect_counts(write_log), home, "master_quality")
    )
    comment_versions = versions(
        write_log,
        first={"from_fetch_id": "fetch_id"},
        last={"last_seen": "created_at"},
        size=row_count,
    )
    saved_versions, _ = run_concurrently(
        spark,
        lambda: save_table(comment_versions, home, "comment_versions"),
        lambda: save_table(daily_rankings(write_log, days), home, "trending_history"),
    )
    return saved_versions.select(
        "id", "version_no", "from_fetch_id", "last_seen", "writes", *VERSIONED_COLUMNS
    )
