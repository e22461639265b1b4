WITH writes AS (SELECT *, $day_seen AS seen_day FROM master_log WHERE created_at IS NOT NULL),
counted AS (
    SELECT * FROM writes JOIN (SELECT DISTINCT seen_day AS as_of FROM writes) ON seen_day <= as_of
    QUALIFY row_number() OVER (PARTITION BY as_of, id ORDER BY seq DESC) = 1
)
SELECT as_of AS as_of_day, * EXCLUDE (as_of) FROM $topic_ranking
