WITH
marked AS (
    SELECT *, coalesce(data_criacao > lag(data_criacao) OVER (PARTITION BY id_workspace ORDER BY data_criacao)
                                      + INTERVAL 30 MINUTE, true) AS opens
    FROM gold_enriquecimentos
    WHERE data_criacao IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY id_workspace ORDER BY data_criacao) AS session_no
    FROM marked
)
SELECT id_workspace, session_no, min(data_criacao) AS first_created, max(data_criacao) AS last_created,
       count(*) AS jobs, count(*) FILTER (processamento_sucesso) AS jobs_sucesso,
       coalesce(sum(total_contatos), 0)::BIGINT AS total_contatos
FROM numbered
GROUP BY ALL
