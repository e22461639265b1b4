-- The current comments and their labels per topic and UTC day.
SELECT topic,
       $day_seen AS seen_day,
       count(*) AS comments,
       count(*) FILTER (sentiment = 'positive') AS positive_count,
       count(*) FILTER (sentiment = 'negative') AS negative_count,
       count(*) FILTER (sentiment = 'neutral') AS neutral_count
FROM $current_comments
WHERE topic IS NOT NULL AND created_at IS NOT NULL
GROUP BY topic, seen_day
