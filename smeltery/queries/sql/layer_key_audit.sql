SELECT id_enriquecimento, 'missing_in_gold' AS finding, id_workspace, status_processamento,
       dw_updated_at AS written_at, processado_gold IS TRUE AS wrongly_marked
FROM bronze_enriquecimentos ANTI JOIN gold_enriquecimentos USING (id_enriquecimento)
UNION ALL
SELECT id_enriquecimento, 'orphan_in_gold', id_workspace, status_processamento, data_atualizacao_dw, false
FROM gold_enriquecimentos ANTI JOIN bronze_enriquecimentos USING (id_enriquecimento)
