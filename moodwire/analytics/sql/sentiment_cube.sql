SELECT grouping(topic) = 1 AS all_topics,
       grouping(seen_day) = 1 AS all_days,
       grouping(sentiment) = 1 AS all_sentiments,
       topic, seen_day, sentiment,
       count(*) AS comments,
       count(DISTINCT article_url) AS articles,
       CAST(coalesce(sum(score), 0) AS BIGINT) AS score_sum
FROM (SELECT *, $day_seen AS seen_day FROM $current_comments)
GROUP BY CUBE (topic, seen_day, sentiment)
HAVING count(*) > 0
