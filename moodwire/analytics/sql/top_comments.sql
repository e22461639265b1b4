SELECT topic,
       sentiment,
       CAST(row_number() OVER (PARTITION BY topic, sentiment ORDER BY score DESC, seq DESC)
            AS INTEGER) AS comment_rank,
       id, article_url, user_comment, score
FROM $current_comments
WHERE topic IS NOT NULL AND score IS NOT NULL AND $label_is_usable
QUALIFY comment_rank <= 3
