"""Backfill missing comments into the master table from the processed table and CSV snapshot."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, rint, when

from moodwire.functions.labels import has_valid_label
from moodwire.functions.text import is_non_empty
from moodwire.models import Labeller
from moodwire.models.saved import DEPLOYED, ModelChoice, open_model
from moodwire.operators.ranking import latest_per_key
from moodwire.operators.sizing import broadcast_if_small
from moodwire.plans.loads import seed_master
from moodwire.schemas import MASTER_SCHEMA
from moodwire.sources.snapshots import snapshot_scan
from moodwire.sources.tables import read_table_or_empty
from moodwire.stores.warehouse import Warehouse
from moodwire.workspace import checkpoint_dataframe, resolve_job_dir, run_concurrently

log = logging.getLogger(__name__)


def find_missing_comments(
    master_df: DataFrame, processed_df: DataFrame, snapshot_df: DataFrame
) -> DataFrame:
    """Return one row, with its ``origin``, for each non-empty id missing from the master table.

    The processed row takes precedence over the latest snapshot record. Processed scores that
    cannot be represented as 64-bit integers become null.
    """
    score = col("score")
    is_valid_long = (score == rint(score)) & (score >= -(2.0**63)) & (score < 2.0**63)
    combined_df = processed_df.withColumns(
        {
            "score": when(is_valid_long, score.try_cast("bigint")),
            "origin": lit("processed"),
        }
    ).unionByName(
        snapshot_df.withColumn("origin", lit("snapshot")), allowMissingColumns=True
    )
    candidates_df = combined_df.filter(is_non_empty("id")).withColumn(
        "is_preferred", col("origin") == "processed"
    )
    deduplicated_df = latest_per_key(
        candidates_df, ["id"], ["is_preferred", "file_no", "record_no"]
    )
    return deduplicated_df.join(master_df.select("id"), "id", "anti").select(
        *MASTER_SCHEMA.names, "origin"
    )


def relabel_invalid_sentiments(comments_df: DataFrame, model: Labeller) -> DataFrame:
    """Relabel comments whose sentiment does not exactly match one of the three valid labels."""
    invalid_df = comments_df.filter(~has_valid_label())
    return comments_df.filter(has_valid_label()).unionByName(
        model.label(invalid_df, "user_comment")
    )


def backfill_master(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    model: ModelChoice = DEPLOYED,
) -> DataFrame:
    """Insert comments found only in the processed table or CSV snapshot into the master table.

    Existing rows are never overwritten. Returns the master table with each row's ``origin`` in
    this run.
    """
    warehouse = Warehouse(spark, resolve_job_dir(spark, home))
    labeller, _ = run_concurrently(
        spark,
        lambda: open_model(spark, data_dir, model),
        lambda: seed_master(warehouse, data_dir),
    )
    master_table = warehouse.master
    processed_df = read_table_or_empty(spark, data_dir, "processed_comments")
    missing_df = checkpoint_dataframe(
        find_missing_comments(
            master_table.read(), processed_df, snapshot_scan(spark, data_dir)
        )
    )
    master_table.upsert(relabel_invalid_sentiments(missing_df, labeller))
    log.info(
        "recovered comments: %s", dict(missing_df.groupBy("origin").count().collect())
    )
    origins_df = broadcast_if_small(missing_df.select("id", "origin"))
    return (
        master_table.read().join(origins_df, "id", "left").fillna({"origin": "master"})
    )
