SELECT topic,
       previous_sentiment AS stored_sentiment,
       sentiment AS new_sentiment,
       count(*) AS comments,
       count(*) / sum(count(*)) OVER (PARTITION BY topic) AS topic_share
FROM $replay_history
GROUP BY topic, previous_sentiment, sentiment
