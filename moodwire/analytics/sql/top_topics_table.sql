SELECT topic,
       topic_rank,
       times_mentioned,
       mean_score,
       CASE WHEN shown > 0.6 THEN 'green' WHEN shown > 0.4 THEN 'yellow' ELSE 'red' END AS band,
       $shown_to_one_decimal AS mean_text,
       format('{:,}', times_mentioned) AS count_text
FROM (SELECT *, mean_score AS shown FROM $trending_topics)
WHERE topic_rank <= 7
