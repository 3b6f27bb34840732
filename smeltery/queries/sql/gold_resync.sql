WITH
-- include: derived_bronze
differing AS (
    SELECT * EXCLUDE (data_atualizacao_dw) FROM derived
    EXCEPT
    SELECT * EXCLUDE (data_atualizacao_dw) FROM gold_enriquecimentos
),
changes AS (
    SELECT d.*, if(g.id_enriquecimento IS NULL, 'inserted', 'updated') AS merge_action
    FROM derived d LEFT JOIN gold_enriquecimentos g ON d.id_enriquecimento = g.id_enriquecimento
    WHERE d.id_enriquecimento IN (SELECT id_enriquecimento FROM differing)
      AND (g.data_atualizacao IS NULL OR d.data_atualizacao >= g.data_atualizacao)
),
-- include: merged_gold
SELECT * FROM merged
