WITH
-- include: derived_bronze
changes AS (
    SELECT *, 'inserted' AS merge_action
    FROM derived_nullable ANTI JOIN gold_enriquecimentos USING (id_enriquecimento)
),
-- include: merged_gold
SELECT * FROM merged
