WITH
writers AS (SELECT unnest(['source_time', 'load_time', 'force_complete', 'repair']) AS writer),
outcomes AS (
    SELECT writer, g.id_enriquecimento IS NOT NULL AS known,
           (b.id_enriquecimento IS NOT NULL
            AND (writer <> 'force_complete' OR b.status_processamento = 'PROCESSING')) IS TRUE AS offered,
           offered AND NOT known AS inserts,
           (offered AND known AND CASE writer
               WHEN 'source_time' THEN b.data_atualizacao > g.data_atualizacao
               WHEN 'load_time' THEN b.dw_updated_at > g.data_atualizacao_dw
               WHEN 'force_complete' THEN true
               ELSE g.status_processamento = ''
                    OR (g.duracao_processamento_minutos + g.tempo_por_contato_minutos) IS NULL
                    OR (g.categoria_tamanho_job || g.tipo_contato) IS NULL
           END) IS TRUE AS updates,
           CASE WHEN writer = 'force_complete' THEN inserts OR g.processamento_sucesso
                WHEN inserts OR updates THEN b.status_processamento = 'COMPLETED'
                ELSE g.processamento_sucesso END AS success
    FROM bronze_enriquecimentos b FULL JOIN gold_enriquecimentos g USING (id_enriquecimento), writers
)
SELECT writer, count(*) FILTER (inserts) AS inserted, count(*) FILTER (updates) AS updated,
       count(*) FILTER (known AND NOT updates) AS unchanged, inserted + updated + unchanged AS total_jobs,
       count(*) FILTER (success) AS jobs_sucesso
FROM writers LEFT JOIN outcomes USING (writer)
GROUP BY writer
