WITH texts AS (SELECT *, user_comment AS text FROM $current_comments)
SELECT texts.* EXCLUDE (seq, sentiment, text),
       label AS sentiment,
       texts.sentiment AS previous_sentiment
FROM texts JOIN $model_labels AS scored ON texts.text IS NOT DISTINCT FROM scored.text
