"""Dashboard data: a CSV snapshot of all comments and the JSON document derived from it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_list,
    create_map,
    explode,
    from_json,
    lit,
    map_from_arrays,
    posexplode,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, MapType

from moodwire.analytics.tallies import (
    TOPIC_METRICS,
    label_shares,
    tally_comments,
    with_score_metrics,
)
from moodwire.functions.labels import DISPLAY_LABELS, LABEL_COUNTS
from moodwire.operators.ranking import latest_per_key
from moodwire.schemas import DOUBLE, LONG, STRING, build_schema
from moodwire.sources.snapshots import snapshot_scan
from moodwire.sources.tables import read_master_writes
from moodwire.stores.batches import BatchId
from moodwire.stores.formats import CsvTable, TextTable
from moodwire.workspace import (
    cached,
    checkpoint_dataframe,
    resolve_job_dir,
    run_concurrently,
)

SNAPSHOT_FILE_SCHEMA = build_schema(
    id=STRING,
    comment=STRING,
    topic=STRING,
    article_title=STRING,
    article_url=STRING,
    score=LONG,
    sentiment=STRING,
)
SNAPSHOT_COLUMNS = ("id", "user_comment", *SNAPSHOT_FILE_SCHEMA.names[2:])

_TOPIC_SCHEMA = build_schema(
    topic=STRING,
    times_mentioned=LONG,
    score_sum=DOUBLE,
    mean_score=DOUBLE,
    **dict.fromkeys(LABEL_COUNTS, LONG),
)
DOCUMENT_SCHEMA = build_schema(
    trending=ArrayType(_TOPIC_SCHEMA),
    insights=MapType(STRING, build_schema(percentage=DOUBLE, total=LONG)),
)

# Ordering columns used, when present in an input, to select the latest row per id.
_ORDER_COLUMNS = ("seq", "file_no", "record_no")


def _select_snapshot_columns(df: DataFrame, origin: str) -> DataFrame:
    """Select the snapshot columns and any ordering columns, and tag each row with ``origin``.

    Missing columns default to an empty string (null for ``score``). Existing nulls are preserved.
    """
    missing_cols = [name for name in SNAPSHOT_COLUMNS if name not in df.columns]
    defaults = {
        name: lit(None).cast(LONG) if name == "score" else lit("")
        for name in missing_cols
    }
    order_cols = [name for name in _ORDER_COLUMNS if name in df.columns]
    filled_df = df.withColumns(defaults).withColumn("origin", lit(origin))
    return filled_df.select(*SNAPSHOT_COLUMNS, "origin", *order_cols)


def merge_into_snapshot(snapshot_df: DataFrame, master_df: DataFrame) -> DataFrame:
    """Upsert master rows into the snapshot, returning one row per id with its ``origin``.

    Master rows take precedence and no ids are deleted. ``master_df`` may hold the current comments
    or the raw log, which is deduplicated in the same shuffle.
    """
    combined_df = _select_snapshot_columns(snapshot_df, "snapshot").unionByName(
        _select_snapshot_columns(master_df, "master"), allowMissingColumns=True
    )
    order_cols = [
        "is_master",
        *(name for name in _ORDER_COLUMNS if name in combined_df.columns),
    ]
    flagged_df = combined_df.withColumn("is_master", col("origin") == "master")
    return latest_per_key(flagged_df, ["id"], order_cols).select(
        *SNAPSHOT_COLUMNS, "origin"
    )


def render_document(topic_stats_df: DataFrame) -> DataFrame:
    """Render the JSON document as one row from per-topic aggregates that include the null topic."""
    entry = struct(
        -col("times_mentioned"), struct("topic", *TOPIC_METRICS).alias("record")
    )
    sections_df = with_score_metrics(topic_stats_df).agg(
        sort_array(collect_list(when(col("topic").isNotNull(), entry))).alias(
            "entries"
        ),
        label_shares().alias("shares"),
    )
    label_metrics = transform("shares", lambda share: share.dropFields("sentiment"))
    insights = coalesce(
        map_from_arrays("shares.sentiment", label_metrics), create_map()
    )
    document = struct(
        col("entries.record").alias("trending"), insights.alias("insights")
    )
    return sections_df.select(
        to_json(document, {"ignoreNullFields": "false"}).alias("value")
    )


def flatten_document(documents_df: DataFrame) -> DataFrame:
    """Flatten the JSON document into one row per trending topic and one per label in ``insights``."""
    parsed_df = documents_df.select(
        from_json("value", DOCUMENT_SCHEMA).alias("document")
    )
    trending_df = parsed_df.select(
        posexplode("document.trending").alias("place", "entry")
    ).select(
        lit("trending").alias("section"),
        col("entry.topic").alias("entry_name"),
        (col("place") + 1).cast(LONG).alias("entry_no"),
        col("entry.times_mentioned").alias("total"),
        lit(None).cast(DOUBLE).alias("percentage"),
        *(f"entry.{name}" for name in TOPIC_METRICS[1:]),
    )
    insights_df = parsed_df.select(
        explode("document.insights").alias("entry_name", "entry")
    ).select(
        lit("insights").alias("section"),
        "entry_name",
        array_position(lit(list(DISPLAY_LABELS)), col("entry_name")).alias("entry_no"),
        "entry.total",
        "entry.percentage",
    )
    return trending_df.unionByName(insights_df, allowMissingColumns=True)


class Dashboard:
    """Manages the CSV snapshot and the published JSON document under the ``home`` directory."""

    def __init__(self, spark: SparkSession, home: str):
        self.snapshot = CsvTable(spark, f"{home}/snapshot", SNAPSHOT_FILE_SCHEMA)
        self.document = TextTable(
            spark, f"{home}/dashboard", build_schema(value=STRING)
        )

    def load(self, initial_df: DataFrame) -> DataFrame:
        """Return the stored snapshot, or ``initial_df`` if none has been written yet."""
        return self._stored() if self.snapshot.exists() else initial_df

    def save(self, comments_df: DataFrame) -> None:
        """Overwrite the snapshot."""
        self.snapshot.replace(comments_df.withColumnRenamed("user_comment", "comment"))

    def amend(self, changed_df: DataFrame, batch_id: BatchId) -> None:
        """Append the changed comments as a new part, first compacting existing parts if due."""
        if self.snapshot.is_due_for_compaction(batch_id):
            self.save(self._stored())
        self.snapshot.append(
            changed_df.withColumnRenamed("user_comment", "comment"), batch_id
        )

    def publish(
        self, topic_stats_df: DataFrame, batch_id: BatchId | None = None
    ) -> None:
        """Render and overwrite the JSON document."""
        self.document.replace(render_document(topic_stats_df), batch_id)

    def refresh(self, initial_df: DataFrame, master_df: DataFrame) -> None:
        """Merge ``master_df`` into the snapshot, save unless ``master_df`` is empty, and publish."""
        with cached(merge_into_snapshot(self.load(initial_df), master_df)) as merged_df:
            run_concurrently(
                merged_df.sparkSession,
                lambda: master_df.isEmpty() or self.save(merged_df),
                lambda: self.publish(tally_comments(merged_df, ["topic"])),
            )

    def entries(self) -> DataFrame:
        """Read the latest published document as flattened rows."""
        return flatten_document(self.document.read())

    def _stored(self) -> DataFrame:
        """Read the snapshot, deduplicating by id across parts. Part paths sort in write order."""
        part_dirs = self.snapshot.live_folders()
        snapshot_df = self.snapshot.read_folders(part_dirs)
        if len(part_dirs) > 1:
            with_path_df = snapshot_df.withColumn("part", col("_metadata.file_path"))
            snapshot_df = latest_per_key(with_path_df, ["id"], ["part"]).drop("part")
        return snapshot_df.withColumnRenamed("comment", "user_comment")


def snapshot_merge(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Upsert the current master comments into the CSV snapshot, retaining snapshot-only rows."""
    dashboard = Dashboard(spark, resolve_job_dir(spark, home))
    master_df = read_master_writes(spark, data_dir)
    snapshot_df = dashboard.load(snapshot_scan(spark, data_dir))
    merged_df = checkpoint_dataframe(merge_into_snapshot(snapshot_df, master_df))
    if not master_df.isEmpty():
        dashboard.save(merged_df)
    return merged_df


def dashboard_refresh(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Refresh the dashboard once: merge master rows into the snapshot and publish the document."""
    dashboard = Dashboard(spark, resolve_job_dir(spark, home))
    dashboard.refresh(
        snapshot_scan(spark, data_dir), read_master_writes(spark, data_dir)
    )
    return dashboard.entries()


def dashboard_from_snapshot(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Publish the initial dashboard document from the snapshot alone, counting every record."""
    dashboard = Dashboard(spark, resolve_job_dir(spark, home))
    dashboard.publish(
        tally_comments(dashboard.load(snapshot_scan(spark, data_dir)), ["topic"])
    )
    return dashboard.entries()
