SELECT topic, score_sum, positive_count,
       max(score_sum) OVER () AS max_score_sum,
       max(positive_count) OVER () AS max_positive_count
FROM $trending_topics
