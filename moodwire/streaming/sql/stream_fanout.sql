SELECT coalesce(m.id, p.id) AS id,
       m.outcome IS NOT NULL AS in_master,
       p.id IS NOT NULL AS in_processed,
       m.score AS master_score,
       m.sentiment,
       p.score AS processed_score,
       p.stored_at
FROM $master_upsert AS m FULL JOIN $processed_upsert AS p ON m.id = p.id
