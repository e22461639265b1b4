-- The last sighting of every id, with the columns of a stored comment.
SELECT id, article_title, article_url, comment_text AS user_comment, topic, score, created_at
FROM raw_comments
QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
