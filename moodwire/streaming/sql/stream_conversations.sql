WITH marked AS (
    SELECT *, created_at > lag(created_at) OVER in_time + INTERVAL 2 HOURS AS after_quiet
    FROM $first_sightings
    WHERE article_url IS NOT NULL AND created_at IS NOT NULL
    WINDOW in_time AS (PARTITION BY article_url ORDER BY created_at)
),
numbered AS (
    SELECT *,
           count(*) FILTER (after_quiet) OVER (PARTITION BY article_url ORDER BY created_at)
           AS burst_no
    FROM marked
)
SELECT article_url,
       min(created_at) AS burst_start,
       max(created_at) AS burst_end,
       count(*) AS comments
FROM numbered
GROUP BY article_url, burst_no
