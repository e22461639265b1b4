WITH texts AS (SELECT *, user_comment AS text FROM $last_sightings)
SELECT texts.* EXCLUDE (text),
       label AS sentiment,
       CASE WHEN EXISTS (SELECT 1 FROM master_log WHERE id IS NOT DISTINCT FROM texts.id)
            THEN 'updated' ELSE 'inserted' END AS outcome
FROM texts JOIN $model_labels AS scored ON texts.text IS NOT DISTINCT FROM scored.text
UNION ALL
SELECT kept.* EXCLUDE (seq), 'kept'
FROM $current_comments AS kept ANTI JOIN texts ON kept.id IS NOT DISTINCT FROM texts.id
