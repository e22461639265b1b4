WITH memberships AS (
    SELECT id,
           topic,
           created_at - to_microseconds(epoch_us(created_at) % 3600000000)
                      - to_hours(unnest(range(24))) AS window_start
    FROM raw_comments
    WHERE id <> '' AND topic IS NOT NULL AND created_at IS NOT NULL
),
counts AS (SELECT window_start, topic, count(DISTINCT id) AS comments FROM memberships GROUP BY ALL)
SELECT window_start,
       topic,
       window_start + INTERVAL 24 HOURS AS window_end,
       CAST(row_number() OVER (PARTITION BY window_start ORDER BY comments DESC, topic) AS INTEGER)
           AS topic_rank,
       comments
FROM counts
QUALIFY topic_rank <= 7
