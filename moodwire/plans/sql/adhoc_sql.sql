SELECT topic,
       count(*) AS comments,
       count(*) FILTER (score > mean_score) AS above_mean,
       count(*) FILTER (writes > 1) AS rewritten
FROM (SELECT *, avg(score) OVER (PARTITION BY topic) AS mean_score FROM $master_compaction)
GROUP BY topic
