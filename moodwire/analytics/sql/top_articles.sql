SELECT topic,
       article_url,
       CAST(row_number() OVER (PARTITION BY topic ORDER BY count(*) DESC, article_url) AS INTEGER)
           AS article_rank,
       count(*) AS comments,
       count(*) FILTER (sentiment = 'negative') AS negative_count,
       count(*) / sum(count(*)) OVER (PARTITION BY topic) AS topic_share
FROM $current_comments
WHERE topic IS NOT NULL AND article_url IS NOT NULL
GROUP BY topic, article_url
QUALIFY article_rank <= 5
