WITH comments AS $current_comments
SELECT sentiment, count(*) AS total, (SELECT count(*) FROM comments) AS all_comments
FROM comments
WHERE sentiment IS NOT NULL
GROUP BY sentiment
