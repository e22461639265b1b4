SELECT seq,
       id,
       CASE WHEN lag(seq) OVER earlier IS NULL THEN 'new'
            WHEN lag(comment_text) OVER earlier IS DISTINCT FROM comment_text THEN 'edited'
            WHEN lag(topic) OVER earlier IS DISTINCT FROM topic THEN 'moved'
            WHEN lag(score) OVER earlier IS DISTINCT FROM score THEN 'rescored' END AS change_kind,
       lag(seq) OVER earlier AS previous_seq,
       score,
       score - lag(score) OVER earlier AS score_delta
FROM raw_comments
WHERE id <> ''
WINDOW earlier AS (PARTITION BY id ORDER BY seq)
QUALIFY change_kind IS NOT NULL
