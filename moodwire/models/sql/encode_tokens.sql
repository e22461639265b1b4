WITH texts AS (SELECT seq, comment_text AS text FROM raw_comments)
SELECT seq, known_words, token_ids
FROM texts JOIN $model_inputs AS inputs ON texts.text IS NOT DISTINCT FROM inputs.text
