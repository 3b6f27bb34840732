SELECT count(*) AS total_jobs, count(*) FILTER (processamento_sucesso) AS jobs_sucesso,
       round((100000 * jobs_sucesso // nullif(total_jobs, 0)) * 0.001, 2)::DECIMAL(5, 2) AS percentual_sucesso,
       round(((sum(minutes) * 1000)::BIGINT // nullif(count(minutes), 0)) * 0.001, 2)::DECIMAL(10, 2)
           AS tempo_medio_minutos,
       max(minutes) AS tempo_maximo_minutos, min(minutes) AS tempo_minimo_minutos,
       sum(total_contatos)::BIGINT AS total_contatos_processados
FROM (SELECT *, duracao_processamento_minutos AS minutes FROM gold_enriquecimentos)
