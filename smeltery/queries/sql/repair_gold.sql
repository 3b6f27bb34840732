WITH
-- include: derived_bronze
changes AS (
    SELECT *, 'inserted' AS merge_action
    FROM derived_nullable ANTI JOIN gold_enriquecimentos USING (id_enriquecimento)
    UNION ALL
    SELECT d.* REPLACE (g.id_workspace AS id_workspace, g.nome_workspace AS nome_workspace,
                        g.total_contatos AS total_contatos, g.data_criacao AS data_criacao,
                        g.data_atualizacao AS data_atualizacao),
           'repaired'
    FROM derived_nullable d JOIN gold_enriquecimentos g USING (id_enriquecimento)
    WHERE g.status_processamento = ''
       OR (g.duracao_processamento_minutos + g.tempo_por_contato_minutos) IS NULL
       OR (g.categoria_tamanho_job || g.tipo_contato) IS NULL
),
-- include: merged_gold
SELECT * FROM merged
