"""Change data capture (CDC) from repeated observations of the same comments."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    inline,
    lit,
    try_subtract,
    when,
)

from moodwire.functions.text import digest, is_non_empty
from moodwire.operators.windows import SkewAwareWindows
from moodwire.schemas import BINARY, LONG, STRING, build_schema
from moodwire.sources.tables import stream_table
from moodwire.stores.batches import BatchId, BatchTable
from moodwire.stores.keyed import KeyedTable, filter_by_keys
from moodwire.streaming.job import StreamJob
from moodwire.streaming.state import leading_rows
from moodwire.workspace import cached, resolve_job_dir, run_concurrently

log = logging.getLogger(__name__)

CHANGE_SCHEMA = build_schema(
    seq=LONG,
    id=STRING,
    change_kind=STRING,
    previous_seq=LONG,
    score=LONG,
    score_delta=LONG,
)

_STATE_SCHEMA = build_schema(
    id=STRING, seq=LONG, text_digest=BINARY, topic=STRING, score=LONG
)


def detect_changes(observations: DataFrame) -> DataFrame:
    """Build change events by comparing observations with their predecessors.

    Only observations flagged ``is_new`` and those directly after one are compared. ``change_kind``
    is the first match among ``new``, ``edited``, ``moved`` and ``rescored``. An unchanged new
    observation emits no event. An unchanged existing one gets a null ``change_kind``, which
    retracts any event previously emitted for it.
    """
    previous = col("previous")
    change_kind = when(previous.isNull(), "new")
    for column, kind in (
        ("text_digest", "edited"),
        ("topic", "moved"),
        ("score", "rescored"),
    ):
        change_kind = change_kind.when(~previous[column].eqNullSafe(col(column)), kind)
    return (
        SkewAwareWindows(observations, ["id"], col("seq"))
        .add(observations, previous=[*_STATE_SCHEMA.names[1:], "is_new"])
        .filter(
            when(col("is_new"), change_kind.isNotNull()).otherwise(previous["is_new"])
        )
        .select(
            "seq",
            "id",
            change_kind.alias("change_kind"),
            previous["seq"].alias("previous_seq"),
            "score",
            try_subtract("score", previous["score"]).alias("score_delta"),
        )
    )


class ChangeFeed(StreamJob):
    """Emits events for new comments, edits, topic changes and score changes.

    The state store holds the latest observation per id. An out-of-order observation is merged into
    the id's history, which stores digests instead of text, and the following event is corrected.
    """

    name = "change_feed"

    def __init__(self, spark: SparkSession, home: str):
        super().__init__(spark, home)
        self.history = BatchTable(spark, f"{home}/sighting_digests", _STATE_SCHEMA)
        self._events = KeyedTable(
            spark, f"{home}/comment_changes", CHANGE_SCHEMA, ["seq"]
        )

    def prepare(self, observations: DataFrame) -> DataFrame:
        hashed = observations.withColumn("text_digest", digest("comment_text"))
        incoming = hashed.filter(is_non_empty("id")).select(*_STATE_SCHEMA.names)
        previous_state = leading_rows(incoming).select(
            inline(array_compact(array("before")))
        )
        return incoming.withColumn("is_new", lit(True)).unionByName(
            previous_state.withColumn("is_new", lit(False))
        )

    def store(self, rows: DataFrame, batch: BatchId) -> None:
        with cached(rows):
            events = detect_changes(self._with_history_of_late_ids(rows, batch))
            run_concurrently(
                self.spark,
                lambda: self._events.upsert(events, batch),
                lambda: self.history.append(
                    rows.filter("is_new").sortWithinPartitions("id"), batch
                ),
            )

    def events(self) -> DataFrame:
        """Return all change events, with corrections applied."""
        return self._events.read().dropna(subset="change_kind")

    def _with_history_of_late_ids(self, rows: DataFrame, batch: BatchId) -> DataFrame:
        new_seq, stored_seq = (
            when(col("is_new") == is_new, col("seq")) for is_new in (True, False)
        )
        is_late = (F.min(new_seq) < F.max(stored_seq)).alias("is_late")
        late_ids = rows.groupBy("id").agg(is_late).filter("is_late")
        if not (late_count := late_ids.count()):
            return rows
        log.warning(
            "%d comments got a sighting out of order; correcting their events",
            late_count,
        )
        history = filter_by_keys(late_ids, "id", self.history.read(before=batch))
        return rows.unionByName(history.withColumn("is_new", lit(False))).distinct()


def stream_comment_changes(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    every: float | None = None,
) -> DataFrame:
    """Convert the observation stream into change events for new and updated comments."""
    job = ChangeFeed(spark, resolve_job_dir(spark, home))
    job.run(stream_table(spark, data_dir, "raw_comments"), every=every)
    return job.events()
