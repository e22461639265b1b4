WITH names(sentiment, slice_no, local_label) AS (
    VALUES ('positive', 1, 'إيجابي'), ('negative', 2, 'سلبي'), ('neutral', 3, 'محايد')
),
slices AS (
    SELECT *,
           percentage AS shown,
           sum(percentage) OVER (ORDER BY slice_no) AS reached,
           nullif(sum(percentage) OVER (), 0) AS whole
    FROM $sentiment_insights JOIN names USING (sentiment)
)
SELECT sentiment, slice_no, local_label, total, percentage,
       $shown_to_one_decimal || '%' AS percentage_text,
       (reached - percentage) / whole AS start_share,
       reached / whole AS end_share
FROM slices
