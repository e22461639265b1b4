"""Ad hoc SQL queries over the master table and its write history."""

from pyspark.sql import DataFrame, SparkSession

from moodwire.sources.tables import get_current_comments, read_master_writes

# Per-topic counts of all comments, those scoring above the topic mean, and those with multiple writes.
TOPIC_ACTIVITY_SQL = """
WITH spans AS (
    SELECT max(seq) AS seq, min(seq) < max(seq) AS is_rewritten FROM comment_log GROUP BY id
),
by_score AS (
    SELECT topic, CAST(score AS DECIMAL(19, 0)) AS score,
           count(*) AS comments, count_if(is_rewritten) AS rewritten
    FROM comments JOIN spans USING (seq)
    GROUP BY ALL
),
compared AS (
    SELECT *, score * sum(nvl2(score, comments, 0)) OVER same_topic
              > sum(score * comments) OVER same_topic AS is_above
    FROM by_score
    WINDOW same_topic AS (PARTITION BY topic)
)
SELECT topic,
       sum(comments) AS comments,
       sum(if(is_above, comments, 0)) AS above_mean,
       sum(rewritten) AS rewritten
FROM compared
GROUP BY topic
"""


def register_views(log_df: DataFrame) -> None:
    """Register the temp views ``comments`` (current rows) and ``comment_log`` (distinct writes)."""
    get_current_comments(log_df).createOrReplaceTempView("comments")
    log_df.dropDuplicates(["id", "seq"]).createOrReplaceTempView("comment_log")


def adhoc_sql(
    spark: SparkSession, data_dir: str, sql: str = TOPIC_ACTIVITY_SQL
) -> DataFrame:
    """Run any Spark SQL query over the views ``comments`` and ``comment_log``."""
    register_views(read_master_writes(spark, data_dir))
    return spark.sql(sql)
