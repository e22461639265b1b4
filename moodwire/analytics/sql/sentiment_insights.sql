WITH comments AS $current_comments,
counts AS (
    SELECT label,
           (SELECT count(*) FROM comments WHERE sentiment = label) AS total,
           (SELECT count(*) FROM comments) AS everything
    FROM (VALUES ('positive'), ('negative'), ('neutral')) AS classes(label)
)
SELECT label AS sentiment, total, round_even(total / everything * 100 * 100, 0) / 100 AS percentage
FROM counts
WHERE everything > 0
