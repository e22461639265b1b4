SELECT $day_seen AS seen_day,
       count(*) AS writes,
       CAST(sum(copies - 1) AS BIGINT) AS repeated_rows,
       count(*) FILTER (coalesce(id, '') = '') AS no_id,
       count(*) FILTER (coalesce(user_comment, '') = '') AS no_text,
       count(*) FILTER (coalesce(article_url, '') = '') AS no_article,
       count(*) FILTER (coalesce(topic, '') IN ('', 'unknown')) AS no_topic,
       count(*) FILTER (score IS NULL) AS no_score,
       count(*) FILTER (NOT $label_is_usable) AS bad_label
FROM (SELECT *, count(*) AS copies FROM master_log GROUP BY ALL)
GROUP BY seen_day
