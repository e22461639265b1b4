WITH texts AS (SELECT example_id, comment_text AS text FROM labelled_comments)
SELECT word,
       row_number() OVER (ORDER BY count(*) DESC, word) AS token_id,
       count(*) AS occurrences,
       count(DISTINCT example_id) AS examples
FROM (SELECT example_id, unnest($words_of_text) AS word FROM texts)
GROUP BY word
QUALIFY token_id <= 5000
