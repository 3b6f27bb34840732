-- peers: the sorted durations of the successful jobs of each type and band.
measured AS (
    SELECT * FROM gold_enriquecimentos WHERE processamento_sucesso AND duracao_processamento_minutos > 0
),
peers AS (
    SELECT tipo_contato, categoria_tamanho_job, count(*) AS n,
           list_sort(list(duracao_processamento_minutos)) AS durations
    FROM measured
    GROUP BY ALL
),
