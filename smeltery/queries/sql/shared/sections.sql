-- From gold. sections: the measures of all jobs, of each status and of each band.
grouped AS (
    SELECT *, unnest([{section: 'total', value: NULL}, {section: 'status', value: status_processamento},
                      {section: 'categoria', value: categoria_tamanho_job}]) AS grp
    FROM gold
),
-- include: measures
sections AS (
    SELECT grp.section AS section, grp.value AS group_value, jobs AS quantidade, successes AS jobs_sucesso,
           round((100000 * jobs // (SELECT count(*) FROM gold)) * 0.001, 2)::DECIMAL(5, 2) AS percentual,
           contacts AS total_contatos, mean_minutes AS tempo_medio_minutos
    FROM measures
),
