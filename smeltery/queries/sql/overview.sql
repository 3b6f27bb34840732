WITH
gold AS (SELECT * FROM gold_enriquecimentos),
-- include: sections
extremes AS (
    SELECT max(duracao_processamento_minutos) AS longest, min(duracao_processamento_minutos) AS shortest FROM gold
)
SELECT {total_jobs: coalesce(jobs, 0), jobs_sucesso: coalesce(successes, 0),
        percentual_sucesso: coalesce(success_rate, 0.0), tempo_medio_minutos: coalesce(mean_minutes, 0.0),
        tempo_maximo_minutos: coalesce(longest, 0.0), tempo_minimo_minutos: coalesce(shortest, 0.0),
        total_contatos_processados: coalesce(contacts, 0)} AS kpis,
       (SELECT coalesce(list(
                   struct_pack(status := group_value, quantidade, percentual, total_contatos, tempo_medio_minutos)
                   ORDER BY group_value NULLS FIRST), [])
        FROM sections WHERE section = 'status') AS distribuicao_status,
       (SELECT coalesce(list(
                   struct_pack(categoria := group_value, quantidade, percentual, total_contatos, tempo_medio_minutos)
                   ORDER BY list_position(['PEQUENO', 'MEDIO', 'GRANDE'], group_value), group_value), [])
        FROM sections WHERE section = 'categoria') AS distribuicao_categoria
FROM extremes LEFT JOIN measures ON grp.section = 'total'
