WITH states AS (
    SELECT DISTINCT *, (user_comment, topic, score, sentiment) AS state FROM master_log
),
marked AS (
    SELECT *, state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY seq) AS is_start
    FROM states
),
numbered AS (
    SELECT *, count(*) FILTER (is_start) OVER (PARTITION BY id ORDER BY seq) AS version_no
    FROM marked
)
SELECT id,
       version_no,
       min(seq) AS from_seq,
       lead(min(seq)) OVER (PARTITION BY id ORDER BY version_no) AS to_seq,
       count(*) AS writes,
       user_comment, topic, score, sentiment
FROM numbered
GROUP BY id, version_no, user_comment, topic, score, sentiment
