SELECT 'trending' AS section, topic AS entry_name, topic_rank AS entry_no, times_mentioned AS total,
       CAST(NULL AS DOUBLE) AS percentage, score_sum, mean_score,
       positive_count, negative_count, neutral_count
FROM $trending_topics
UNION ALL BY NAME
SELECT 'insights' AS section, sentiment AS entry_name, slice_no AS entry_no, total, percentage
FROM $sentiment_shares
