WITH counted AS (SELECT *, 'all time' AS as_of FROM $current_comments)
SELECT * EXCLUDE (as_of) FROM $topic_ranking
