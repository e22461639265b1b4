WITH days AS $daily_label_counts
SELECT *,
       (positive_count - negative_count) / comments AS net_sentiment,
       (SELECT (positive_count - negative_count) / comments FROM days
        WHERE topic = today.topic AND seen_day = today.seen_day - 1) AS previous_net,
       (SELECT sum(positive_count - negative_count) / sum(comments) FROM days
        WHERE topic = today.topic AND today.seen_day - seen_day BETWEEN 0 AND 6) AS week_net
FROM days AS today
