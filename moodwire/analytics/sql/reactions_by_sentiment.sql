WITH totals AS (
    SELECT topic,
           sentiment,
           count(*) AS comments,
           CAST(coalesce(sum(score) FILTER (score > 0), 0) AS BIGINT) AS approval,
           CAST(coalesce(-sum(score) FILTER (score < 0), 0) AS BIGINT) AS disapproval,
           median(score) AS median_score
    FROM $current_comments
    WHERE topic IS NOT NULL AND $label_is_usable
    GROUP BY topic, sentiment
)
SELECT *, approval / nullif(sum(approval) OVER (PARTITION BY topic), 0) AS approval_share
FROM totals
