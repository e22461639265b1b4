WITH aged AS (
    SELECT topic, created_at, (SELECT max(created_at) FROM raw_comments) AS newest
    FROM $first_sightings
),
counts AS (
    SELECT topic,
           count(*) FILTER (created_at > newest - INTERVAL 24 HOURS) AS recent,
           count(*) - recent AS earlier,
           recent - earlier AS gain
    FROM aged
    WHERE topic IS NOT NULL AND created_at > newest - INTERVAL 48 HOURS
    GROUP BY topic
)
SELECT *,
       gain / nullif(earlier, 0) AS growth,
       row_number() OVER (ORDER BY gain DESC, topic) AS momentum_rank
FROM counts
