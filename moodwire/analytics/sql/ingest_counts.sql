SELECT run_id, article_url, article_title,
       count(*) AS comments,
       count(*) FILTER (seq IN (SELECT seq FROM $first_sightings)) AS new_comments,
       CAST(sum(count(*)) OVER (PARTITION BY run_id) AS BIGINT) AS run_comments
FROM raw_comments
GROUP BY run_id, article_url, article_title
