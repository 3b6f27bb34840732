SELECT * REPLACE (true AS processado_gold, TIMESTAMP '2025-04-07' AS dw_updated_at)
FROM bronze_enriquecimentos SEMI JOIN gold_enriquecimentos USING (id_enriquecimento)
UNION ALL
SELECT * FROM bronze_enriquecimentos ANTI JOIN gold_enriquecimentos USING (id_enriquecimento)
