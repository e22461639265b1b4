WITH days AS (
    SELECT $day_seen AS seen_day, word, count(*) AS comments
    FROM $comment_words
    WHERE created_at IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT today.*,
           coalesce(earlier.comments, 0) AS previous_comments,
           (today.comments + 1) / (previous_comments + 1) AS rise
    FROM days AS today
    LEFT JOIN days AS earlier ON earlier.word = today.word AND earlier.seen_day = today.seen_day - 1
    WHERE today.comments >= 3
)
SELECT seen_day,
       word,
       CAST(row_number() OVER (PARTITION BY seen_day ORDER BY rise DESC, word) AS INTEGER)
           AS word_rank,
       comments, previous_comments, rise
FROM compared
QUALIFY word_rank <= 10
