SELECT article_url,
       last(article_title ORDER BY seq) AS article_title,
       last(topic ORDER BY seq) AS topic,
       count(*) AS comments,
       CAST(coalesce(sum(score), 0) AS BIGINT) AS score_sum,
       count(*) FILTER (sentiment = 'positive') AS positive_count,
       count(*) FILTER (sentiment = 'negative') AS negative_count,
       count(*) FILTER (sentiment = 'neutral') AS neutral_count,
       (positive_count - negative_count) / comments AS net_sentiment,
       2 * least(positive_count, negative_count) / comments AS divisiveness,
       max(created_at) AS last_seen
FROM $current_comments
WHERE article_url IS NOT NULL
GROUP BY article_url
