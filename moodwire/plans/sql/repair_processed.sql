WITH missed AS (
    SELECT * FROM $current_comments WHERE seq IN (SELECT master_seq FROM $store_reconciliation)
)
SELECT * FROM processed_comments ANTI JOIN missed USING (id)
UNION ALL
SELECT id, article_title, article_url, user_comment, topic, CAST(score AS DOUBLE),
       date_trunc('millisecond', created_at), TIMESTAMPTZ '2025-03-08 00:00:00+00'
FROM missed
