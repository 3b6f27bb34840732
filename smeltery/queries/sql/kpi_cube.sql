SELECT grouping(tipo_contato, status_processamento, categoria_tamanho_job)::INTEGER AS rollup_level,
       tipo_contato, status_processamento, categoria_tamanho_job,
       count(*) AS jobs, count(DISTINCT id_workspace) AS workspaces,
       count(*) FILTER (processamento_sucesso) AS jobs_sucesso, sum(total_contatos)::BIGINT AS total_contatos,
       round(((sum(duracao_processamento_minutos) * 1000)::BIGINT
              // nullif(count(duracao_processamento_minutos), 0)) * 0.001, 2)::DECIMAL(10, 2) AS tempo_medio_minutos
FROM gold_enriquecimentos
GROUP BY CUBE (tipo_contato, status_processamento, categoria_tamanho_job)
HAVING count(*) > 0
