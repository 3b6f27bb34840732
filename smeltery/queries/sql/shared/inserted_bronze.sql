-- From arrivals. inserted: Bronze after an insert-only load, with cycles as load times.
inserted AS (
    SELECT *, 'unchanged' AS merge_action FROM bronze_enriquecimentos
    UNION ALL
    SELECT id_enriquecimento, id_workspace, nome_workspace, total_contatos, tipo_contato, status_processamento,
           data_criacao, data_atualizacao, payload_original, false, cycle_at, cycle_at, 'inserted'
    FROM arrivals ANTI JOIN bronze_enriquecimentos USING (id_enriquecimento)
    QUALIFY seq = min(seq) OVER (PARTITION BY id_enriquecimento)
),
