-- The padded token ids of each distinct value in the table texts(text).
WITH split AS (SELECT text, $words_of_text AS words FROM (SELECT DISTINCT text FROM texts)),
known AS (
    SELECT text, list(token_id ORDER BY place) AS ids
    FROM (SELECT text, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    JOIN tokenizer_words USING (word)
    GROUP BY text
)
SELECT split.text,
       len(words) AS all_words,
       CAST(coalesce(len(ids), 0) AS INTEGER) AS known_words,
       list_concat(repeat([CAST(0 AS BIGINT)], 100), ids)[-100:] AS token_ids
FROM split LEFT JOIN known ON split.text IS NOT DISTINCT FROM known.text
