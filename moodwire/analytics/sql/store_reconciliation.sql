WITH compared AS (
    SELECT coalesce(m.id, p.id) AS id,
           CASE WHEN p.id IS NULL THEN 'only_master'
                WHEN m.id IS NULL THEN 'only_processed'
                ELSE 'differs' END AS finding,
           concat_ws(
               ',',
               CASE WHEN m.article_title IS DISTINCT FROM p.article_title THEN 'article_title' END,
               CASE WHEN m.article_url IS DISTINCT FROM p.article_url THEN 'article_url' END,
               CASE WHEN m.user_comment IS DISTINCT FROM p.user_comment THEN 'user_comment' END,
               CASE WHEN m.topic IS DISTINCT FROM p.topic THEN 'topic' END,
               CASE WHEN CAST(m.score AS DOUBLE) IS DISTINCT FROM p.score THEN 'score' END,
               CASE WHEN epoch_us(m.created_at) // 1000
                         IS DISTINCT FROM epoch_us(p.created_at) // 1000 THEN 'created_at' END
           ) AS unequal,
           m.seq AS master_seq,
           p.stored_at
    FROM (SELECT * FROM $current_comments WHERE id IS NOT NULL) AS m
    FULL JOIN processed_comments AS p ON m.id = p.id
)
SELECT id, finding, CASE WHEN finding = 'differs' THEN unequal END AS differing,
       master_seq, stored_at
FROM compared
WHERE finding <> 'differs' OR unequal <> ''
