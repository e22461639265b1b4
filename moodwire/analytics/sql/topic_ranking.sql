-- The topics of the table "counted", ranked within each value of its column "as_of".
SELECT as_of,
       topic,
       row_number() OVER (PARTITION BY as_of ORDER BY count(id) DESC, topic) AS topic_rank,
       count(id) AS times_mentioned,
       CAST(coalesce(sum(score), 0) AS DOUBLE) AS score_sum,
       score_sum / nullif(count(score), 0) AS mean_score,
       count(*) FILTER (sentiment = 'positive') AS positive_count,
       count(*) FILTER (sentiment = 'negative') AS negative_count,
       count(*) FILTER (sentiment = 'neutral') AS neutral_count
FROM counted
WHERE topic IS NOT NULL
GROUP BY as_of, topic
