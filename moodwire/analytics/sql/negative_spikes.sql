WITH days AS $daily_label_counts,
compared AS (
    SELECT today.topic, today.seen_day, today.comments, today.negative_count AS negatives,
           CAST(coalesce(sum(base.comments), 0) AS BIGINT) AS base_comments,
           CAST(coalesce(sum(base.negative_count), 0) AS BIGINT) AS base_negatives
    FROM days AS today
    LEFT JOIN days AS base
        ON base.topic = today.topic AND today.seen_day - base.seen_day BETWEEN 1 AND 7
    GROUP BY ALL
)
SELECT *,
       least(comments, base_comments) >= 10
       AND 5 * (negatives * base_comments - base_negatives * comments) >= comments * base_comments
       AS is_spike
FROM compared
