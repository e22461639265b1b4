SELECT created_at - to_microseconds(epoch_us(created_at) % 3600000000) AS window_start,
       topic,
       count(*) AS comments,
       count(*) FILTER (sentiment = 'positive') AS positive_count,
       count(*) FILTER (sentiment = 'negative') AS negative_count,
       count(*) FILTER (sentiment = 'neutral') AS neutral_count,
       CAST(coalesce(sum(score), 0) AS BIGINT) AS score_sum
FROM $current_comments
WHERE topic IS NOT NULL AND created_at IS NOT NULL
GROUP BY window_start, topic
