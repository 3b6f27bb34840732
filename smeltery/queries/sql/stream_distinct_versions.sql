SELECT DISTINCT * EXCLUDE (arrival_id, cycle_at)
FROM feed_records
WHERE id_enriquecimento IS NOT NULL AND id_workspace IS NOT NULL
