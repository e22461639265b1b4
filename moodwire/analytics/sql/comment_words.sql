-- The current comments, each repeated once for every distinct word in it.
SELECT *, unnest(list_distinct($words_of_text)) AS word
FROM (SELECT topic, sentiment, created_at, user_comment AS text FROM $current_comments)
