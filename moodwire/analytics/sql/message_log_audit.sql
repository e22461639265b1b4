WITH stepped AS (
    SELECT *,
           msg_offset - 1
           - lag(msg_offset) OVER (PARTITION BY broker_topic, msg_partition ORDER BY msg_offset)
           AS absent
    FROM comment_messages
)
SELECT broker_topic,
       msg_partition,
       count(*) AS deliveries,
       count(DISTINCT msg_offset) AS messages,
       min(msg_offset) AS first_offset,
       max(msg_offset) AS last_offset,
       count(*) FILTER (absent > 0) AS gaps,
       CAST(coalesce(sum(absent) FILTER (absent > 0), 0) AS BIGINT) AS missing_offsets,
       coalesce(max(absent) FILTER (absent > 0), 0) AS largest_gap,
       max(msg_time) AS latest_time
FROM stepped
GROUP BY broker_topic, msg_partition
