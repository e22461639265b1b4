SELECT topic,
       count(*) AS comment_count,
       avg(score) AS avg_score,
       min(created_at) AS earliest_comment,
       max(created_at) AS latest_comment
FROM raw_comments
GROUP BY topic
