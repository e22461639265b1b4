-- The deployed model's scores and label for each distinct value in the table texts(text).
SELECT text,
       CAST(coalesce(sum(w_negative), 0) AS BIGINT) AS negative_score,
       CAST(coalesce(sum(w_neutral), 0) AS BIGINT) AS neutral_score,
       CAST(coalesce(sum(w_positive), 0) AS BIGINT) AS positive_score,
       CASE WHEN negative_score >= greatest(neutral_score, positive_score) THEN 'negative'
            WHEN neutral_score >= positive_score THEN 'neutral'
            ELSE 'positive' END AS label
FROM (SELECT text, unnest(token_ids) AS token_id FROM $model_inputs)
LEFT JOIN token_weights USING (token_id)
GROUP BY text
