WITH RECURSIVE seen AS (
    SELECT DISTINCT article_url, nullif(id, '') AS id FROM raw_comments
    WHERE article_url IS NOT NULL
),
reached(article_url, origin) AS (
    SELECT article_url, article_url FROM seen
    UNION
    SELECT there.article_url, origin
    FROM reached
    JOIN seen AS here USING (article_url)
    JOIN seen AS there ON there.id = here.id AND there.article_url > origin
),
members AS (SELECT article_url, min(origin) AS group_url FROM reached GROUP BY article_url),
sizes AS (
    SELECT group_url,
           count(DISTINCT article_url) AS group_urls,
           count(DISTINCT id) AS group_comments
    FROM members JOIN seen USING (article_url)
    GROUP BY group_url
)
SELECT article_url, group_url, group_urls, group_comments FROM members JOIN sizes USING (group_url)
