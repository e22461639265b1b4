"""Export all extracted comments to CSV."""

import logging
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from moodwire.functions.time import to_utc
from moodwire.schemas import LONG, STRING, conform_to_schema, build_schema
from moodwire.settings import FIXED_CLOCK
from moodwire.sources.pages import harvest_comments
from moodwire.stores.formats import CSV_READ_OPTIONS, CSV_WRITE_OPTIONS
from moodwire.workspace import resolve_job_dir

log = logging.getLogger(__name__)

EXPORT_SCHEMA = build_schema(
    id=STRING,
    comment=STRING,
    topic=STRING,
    article_title=STRING,
    article_url=STRING,
    score=LONG,
)


@dataclass(frozen=True)
class ExportResult:
    """Output path and comment count of an export."""

    path: str
    comments: int


def write_export(
    comments_df: DataFrame, output_dir: str, clock: datetime | None = None
) -> ExportResult:
    """Write ``comments_<date>_<time>`` under ``output_dir``. Never overwrites an existing export."""
    path = f"{output_dir}/comments_{to_utc(clock or datetime.now(UTC)):%Y%m%d_%H%M%S}"
    write_metrics = Observation()
    export_df = conform_to_schema(
        comments_df.withColumnRenamed("comment_text", "comment"), EXPORT_SCHEMA
    )
    export_df.observe(write_metrics, count("*").alias("rows")).write.options(
        **CSV_WRITE_OPTIONS
    ).csv(path)
    return ExportResult(path, write_metrics.get["rows"])


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the comments from a CSV export."""
    export_df = spark.read.schema(EXPORT_SCHEMA).options(**CSV_READ_OPTIONS).csv(path)
    return export_df.withColumnRenamed("comment", "comment_text").fillna("")


def harvest_export(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    clock: datetime | None = FIXED_CLOCK,
) -> DataFrame:
    """Export comments from all saved feeds and pages to a timestamped CSV, and read it back."""
    export = write_export(
        harvest_comments(spark, data_dir), resolve_job_dir(spark, home), clock
    )
    log.info("exported %d comments to %s", export.comments, export.path)
    return read_export(spark, export.path)
