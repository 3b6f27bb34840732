-- From grouped, Gold rows labelled with a group grp. measures: each group's KPIs.
measures AS (
    SELECT grp,
           count(*) AS jobs,
           count(*) FILTER (processamento_sucesso) AS successes,
           round((100000 * successes // jobs) * 0.001, 2)::DECIMAL(5, 2) AS success_rate,
           sum(total_contatos)::BIGINT AS contacts,
           round(((sum(duracao_processamento_minutos) * 1000)::BIGINT
                  // nullif(count(duracao_processamento_minutos), 0)) * 0.001, 2)::DECIMAL(10, 2) AS mean_minutes
    FROM grouped
    GROUP BY grp
),
