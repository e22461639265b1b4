SELECT *,
       (SELECT count(DISTINCT seq) FROM master_log WHERE id IS NOT DISTINCT FROM latest.id)
           AS writes
FROM $current_comments AS latest
