SELECT id,
       count(*) AS sightings,
       min(created_at) AS first_seen,
       max(created_at) AS last_seen,
       first(score ORDER BY created_at, seq) FILTER (is_timed) AS first_score,
       last(score ORDER BY created_at, seq) FILTER (is_timed) AS last_score,
       last_score - first_score AS score_gain,
       max(score) AS peak_score,
       count(DISTINCT comment_text) AS text_versions
FROM (SELECT *, score IS NOT NULL AND created_at IS NOT NULL AS is_timed FROM raw_comments)
WHERE id <> ''
GROUP BY id
