WITH counts AS (
    SELECT topic, sentiment, word,
           count(*) AS with_label,
           CAST(sum(count(*)) OVER (PARTITION BY topic, word) - count(*) AS BIGINT) AS with_others,
           (with_label + 1) / (with_others + 1) AS contrast
    FROM $comment_words
    WHERE topic IS NOT NULL AND $label_is_usable
    GROUP BY topic, sentiment, word
)
SELECT topic, sentiment, word,
       CAST(row_number() OVER (PARTITION BY topic, sentiment ORDER BY contrast DESC, word)
            AS INTEGER) AS word_rank,
       with_label, with_others, contrast
FROM counts
WHERE with_label >= 3
QUALIFY word_rank <= 10
