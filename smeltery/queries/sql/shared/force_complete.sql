-- From running, the Bronze rows that are being processed.
changes AS (
    SELECT * REPLACE ('CONCLUIDO' AS status_processamento), 'updated' AS merge_action
    FROM gold_enriquecimentos SEMI JOIN running USING (id_enriquecimento)
    UNION ALL
    SELECT id_enriquecimento, id_workspace, nome_workspace, total_contatos, tipo_contato, 'CONCLUIDO',
           data_criacao, data_atualizacao, 0::DECIMAL(10, 2), 0::DECIMAL(10, 4), true,
           CASE WHEN total_contatos < 100 THEN 'PEQUENO' WHEN total_contatos < 500 THEN 'MEDIO'
                WHEN total_contatos < 1000 THEN 'GRANDE' ELSE 'MUITO_GRANDE' END,
           false, TIMESTAMP '2025-04-07', 'inserted'
    FROM running ANTI JOIN gold_enriquecimentos USING (id_enriquecimento)
),
-- include: merged_gold
