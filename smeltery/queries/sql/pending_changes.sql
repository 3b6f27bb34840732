SELECT b.id_enriquecimento, b.id_workspace, g.id_enriquecimento IS NULL AS is_new,
       (b.data_atualizacao > g.data_atualizacao) IS TRUE AS newer_at_source,
       (b.dw_updated_at > g.data_atualizacao_dw) IS TRUE AS newer_by_load
FROM bronze_enriquecimentos b LEFT JOIN gold_enriquecimentos g USING (id_enriquecimento)
WHERE is_new OR newer_at_source OR newer_by_load
