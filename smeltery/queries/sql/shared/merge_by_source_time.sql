changes AS (
    SELECT d.*, if(g.id_enriquecimento IS NULL, 'inserted', 'updated') AS merge_action
    FROM derived d LEFT JOIN gold_enriquecimentos g ON d.id_enriquecimento = g.id_enriquecimento
    WHERE g.id_enriquecimento IS NULL OR d.data_atualizacao > g.data_atualizacao
),
-- include: merged_gold
