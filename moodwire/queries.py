"""Registry of named jobs. Each takes a SparkSession and a data directory and returns a DataFrame."""

from moodwire.analytics.articles import article_aliases, article_sentiment, top_articles
from moodwire.analytics.audits import (
    master_quality,
    message_delays,
    message_log_audit,
    store_reconciliation,
)
from moodwire.analytics.charts import (
    engagement_scatter,
    sentiment_shares,
    sentiment_stack,
    top_topics_table,
)
from moodwire.analytics.crawl import feed_coverage, vanished_comments
from moodwire.analytics.estimates import (
    approx_distinct_comments,
    approx_frequent_words,
    approx_score_quantiles,
    approx_sentiment_shares,
)
from moodwire.analytics.history import comment_history, comment_versions, ingest_counts
from moodwire.analytics.reactions import (
    reactions_by_sentiment,
    sentiment_cube,
    top_comments,
)
from moodwire.analytics.threads import reply_threads
from moodwire.analytics.topics import (
    sentiment_counts,
    sentiment_insights,
    topic_slice,
    topic_summary,
    trending_last_24h,
    trending_topics,
)
from moodwire.analytics.trends import (
    negative_spikes,
    sentiment_over_time,
    topic_momentum,
    trending_history,
)
from moodwire.analytics.words import sentiment_keywords, trending_words
from moodwire.models.bayes import train_sentiment
from moodwire.models.clusters import article_clusters
from moodwire.models.cross_validation import cross_validate_sentiment
from moodwire.models.evaluation import compare_models, evaluate_model, relabel_drift
from moodwire.models.linear import label_comments
from moodwire.models.network import score_with_network
from moodwire.models.sequence import train_sequence_model
from moodwire.models.themes import discussion_themes
from moodwire.models.topics import infer_unknown_topics
from moodwire.models.vocabulary import (
    encode_tokens,
    fit_vocabulary,
    vocabulary_coverage,
)
from moodwire.plans.adhoc import adhoc_sql
from moodwire.plans.backfill import backfill_master
from moodwire.plans.dashboard import (
    dashboard_from_snapshot,
    dashboard_refresh,
    snapshot_merge,
)
from moodwire.plans.export import harvest_export
from moodwire.plans.publishing import publish_messages
from moodwire.plans.retraining import retrain_and_relabel
from moodwire.sources.feeds import feed_scan
from moodwire.sources.pages import (
    extract_comments,
    extract_topics,
    extraction_rejects,
    harvest_comments,
)
from moodwire.sources.snapshots import snapshot_scan
from moodwire.streaming.alerts import stream_negative_alerts
from moodwire.streaming.application import live_application
from moodwire.streaming.archive import stream_resume
from moodwire.streaming.changes import stream_comment_changes
from moodwire.streaming.conversations import stream_conversations
from moodwire.streaming.fetch_watch import stream_feed_page_join
from moodwire.streaming.history import live_history
from moodwire.streaming.ingest import collect_and_store, replay_history, stream_fanout
from moodwire.streaming.trending import stream_trending_24h

__all__ = [
    "adhoc_sql",
    "approx_distinct_comments",
    "approx_frequent_words",
    "approx_score_quantiles",
    "approx_sentiment_shares",
    "article_aliases",
    "article_clusters",
    "article_sentiment",
    "backfill_master",
    "collect_and_store",
    "comment_history",
    "comment_versions",
    "compare_models",
    "cross_validate_sentiment",
    "dashboard_from_snapshot",
    "dashboard_refresh",
    "discussion_themes",
    "encode_tokens",
    "engagement_scatter",
    "evaluate_model",
    "extract_comments",
    "extract_topics",
    "extraction_rejects",
    "feed_coverage",
    "feed_scan",
    "fit_vocabulary",
    "harvest_comments",
    "harvest_export",
    "infer_unknown_topics",
    "ingest_counts",
    "label_comments",
    "live_application",
    "live_history",
    "master_quality",
    "message_delays",
    "message_log_audit",
    "negative_spikes",
    "publish_messages",
    "reactions_by_sentiment",
    "relabel_drift",
    "replay_history",
    "reply_threads",
    "retrain_and_relabel",
    "score_with_network",
    "sentiment_counts",
    "sentiment_cube",
    "sentiment_insights",
    "sentiment_keywords",
    "sentiment_over_time",
    "sentiment_shares",
    "sentiment_stack",
    "snapshot_merge",
    "snapshot_scan",
    "store_reconciliation",
    "stream_comment_changes",
    "stream_conversations",
    "stream_fanout",
    "stream_feed_page_join",
    "stream_negative_alerts",
    "stream_resume",
    "stream_trending_24h",
    "top_articles",
    "top_comments",
    "top_topics_table",
    "topic_momentum",
    "topic_slice",
    "topic_summary",
    "train_sentiment",
    "train_sequence_model",
    "trending_history",
    "trending_last_24h",
    "trending_topics",
    "trending_words",
    "vanished_comments",
    "vocabulary_coverage",
]
