WITH counted AS (
    SELECT *, max(created_at) OVER () AS as_of FROM $current_comments
    QUALIFY created_at > as_of - INTERVAL 24 HOURS
)
SELECT * EXCLUDE (as_of), as_of FROM $topic_ranking
