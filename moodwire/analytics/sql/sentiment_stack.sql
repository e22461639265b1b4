WITH segments AS (
    SELECT topic,
           topic_rank,
           unnest([1, 2, 3]) AS segment_no,
           unnest(['positive', 'negative', 'neutral']) AS sentiment,
           unnest([positive_count, negative_count, neutral_count]) AS comments
    FROM $trending_topics
    WHERE topic_rank <= 10
),
stacked AS (
    SELECT *, CAST(sum(comments) OVER (PARTITION BY topic ORDER BY segment_no) AS BIGINT) AS top
    FROM segments
)
SELECT topic, sentiment, topic_rank, comments,
       top - comments AS lower_bound, top AS upper_bound, max(top) OVER () AS tallest_stack
FROM stacked
