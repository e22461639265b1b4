WITH texts AS (SELECT seq, id, comment_text AS text FROM raw_comments)
SELECT seq, id, negative_score, neutral_score, positive_score, label AS sentiment
FROM texts JOIN $model_labels AS scored ON texts.text IS NOT DISTINCT FROM scored.text
