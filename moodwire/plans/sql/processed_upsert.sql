WITH loaded AS (SELECT * FROM $last_sightings WHERE id IS NOT NULL)
SELECT * FROM processed_comments ANTI JOIN loaded USING (id)
UNION ALL
SELECT id, article_title, article_url, user_comment, topic, CAST(score AS DOUBLE),
       date_trunc('millisecond', created_at), TIMESTAMPTZ '2025-03-08 00:00:00+00'
FROM loaded
