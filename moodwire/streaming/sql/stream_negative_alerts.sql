WITH first_writes AS (
    SELECT * FROM master_log
    WHERE id <> ''
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1
),
running AS (
    SELECT article_url, seq, created_at,
           count(*) OVER so_far AS comments,
           count(*) FILTER (sentiment = 'negative') OVER so_far AS negatives
    FROM first_writes
    WHERE article_url IS NOT NULL
    WINDOW so_far AS (PARTITION BY article_url ORDER BY seq)
)
SELECT * FROM running
WHERE comments >= 5 AND 5 * negatives >= 3 * comments
QUALIFY row_number() OVER (PARTITION BY article_url ORDER BY seq) = 1
