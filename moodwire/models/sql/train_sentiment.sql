WITH texts AS (
    SELECT sentiment, comment_text AS text FROM labelled_comments
    WHERE $label_is_usable AND fold_no IS DISTINCT FROM 0
),
appearances AS (SELECT sentiment, unnest($words_of_text) AS word FROM texts),
counts AS (SELECT sentiment, word, count(*) AS found FROM appearances GROUP BY ALL),
classes AS (
    SELECT sentiment,
           ln(count(*) / sum(count(*)) OVER ()) AS log_prior,
           (SELECT list(DISTINCT word) FROM appearances) AS vocabulary
    FROM texts GROUP BY sentiment
)
SELECT sentiment,
       word,
       coalesce(found, 0) AS occurrences,
       ln((occurrences + 1) / sum(occurrences + 1) OVER (PARTITION BY sentiment)) AS log_likelihood,
       log_prior
FROM (SELECT sentiment, log_prior, unnest(vocabulary) AS word FROM classes)
LEFT JOIN counts USING (sentiment, word)
