WITH
grouped AS (
    SELECT *, {workspace: id_workspace, created: data_criacao::DATE} AS grp
    FROM gold_enriquecimentos
    WHERE data_criacao IS NOT NULL
),
-- include: measures
SELECT d.grp.workspace AS id_workspace, d.grp.created AS created_day, d.jobs, d.successes AS jobs_sucesso,
       d.contacts AS total_contatos, d.mean_minutes AS tempo_medio_minutos, sum(w.jobs)::BIGINT AS jobs_7d,
       round((100000 * sum(w.successes) // sum(w.jobs))::BIGINT * 0.001, 2)::DECIMAL(5, 2) AS taxa_sucesso_7d
FROM measures d JOIN measures w
  ON w.grp.workspace = d.grp.workspace AND w.grp.created BETWEEN d.grp.created - 6 AND d.grp.created
GROUP BY ALL
