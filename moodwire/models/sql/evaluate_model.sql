WITH texts AS (
    SELECT sentiment AS hand_label, comment_text AS text FROM labelled_comments
    WHERE $label_is_usable
),
tested AS (
    SELECT hand_label, label
    FROM texts JOIN $model_labels AS scored ON texts.text IS NOT DISTINCT FROM scored.text
),
counts AS (
    SELECT sentiment,
           (SELECT count(*) FROM tested WHERE hand_label = sentiment) AS actual,
           (SELECT count(*) FROM tested WHERE label = sentiment) AS predicted,
           (SELECT count(*) FROM tested WHERE label = sentiment AND hand_label = label) AS correct
    FROM (VALUES ('negative'), ('neutral'), ('positive')) AS classes(sentiment)
)
SELECT *,
       correct / nullif(predicted, 0) AS class_precision,
       correct / nullif(actual, 0) AS class_recall,
       2 * correct / nullif(actual + predicted, 0) AS f1,
       sum(correct) OVER () / nullif(sum(actual) OVER (), 0) AS accuracy
FROM counts
