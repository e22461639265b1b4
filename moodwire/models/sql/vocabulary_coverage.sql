WITH texts AS (SELECT created_at, user_comment AS text FROM $current_comments)
SELECT $day_seen AS seen_day,
       count(*) AS comments,
       CAST(sum(all_words) AS BIGINT) AS words,
       CAST(sum(all_words - known_words) AS BIGINT) AS unknown_words,
       unknown_words / nullif(words, 0) AS unknown_share,
       count(*) FILTER (known_words = 0) AS blind_comments,
       count(*) FILTER (known_words > 100) AS cut_comments
FROM texts JOIN $model_inputs AS inputs ON texts.text IS NOT DISTINCT FROM inputs.text
GROUP BY seen_day
