WITH
-- include: derived_bronze
-- include: merge_by_source_time
SELECT if(merge_action = 'inserted', 'insert', 'update_after') AS change_type, * EXCLUDE (merge_action)
FROM changes
UNION ALL
SELECT 'update_before', * FROM gold_enriquecimentos SEMI JOIN changes USING (id_enriquecimento)
