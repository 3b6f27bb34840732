-- From arrivals. upserted: Bronze after an upsert, with cycles as load times. upserted_now: with the run time.
firsts AS (SELECT * FROM arrivals QUALIFY seq = min(seq) OVER (PARTITION BY id_enriquecimento)),
lasts AS (SELECT * FROM arrivals QUALIFY seq = max(seq) OVER (PARTITION BY id_enriquecimento)),
upserted AS (
    SELECT *, 'unchanged' AS merge_action FROM bronze_enriquecimentos ANTI JOIN lasts USING (id_enriquecimento)
    UNION ALL
    SELECT id_enriquecimento, b.id_workspace, l.nome_workspace, l.total_contatos, l.tipo_contato,
           l.status_processamento, b.data_criacao, l.data_atualizacao,
           b.payload_original, b.processado_gold, b.dw_ingested_at, l.cycle_at, 'updated'
    FROM bronze_enriquecimentos b JOIN lasts l USING (id_enriquecimento)
    UNION ALL
    SELECT id_enriquecimento, f.id_workspace, l.nome_workspace, l.total_contatos, l.tipo_contato,
           l.status_processamento, f.data_criacao, l.data_atualizacao,
           NULL, false, f.cycle_at, l.cycle_at, 'inserted'
    FROM firsts f JOIN lasts l USING (id_enriquecimento) ANTI JOIN bronze_enriquecimentos USING (id_enriquecimento)
),
upserted_now AS (
    SELECT * REPLACE (
        if(merge_action = 'inserted', TIMESTAMP '2025-04-07', dw_ingested_at) AS dw_ingested_at,
        if(merge_action <> 'unchanged', TIMESTAMP '2025-04-07', dw_updated_at) AS dw_updated_at
    )
    FROM upserted
),
