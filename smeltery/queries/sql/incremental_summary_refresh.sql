WITH
-- include: derived_bronze
-- include: merge_by_source_time
grouped AS (SELECT *, {workspace: id_workspace, status: status_processamento} AS grp FROM merged),
-- include: measures
SELECT grp.workspace AS id_workspace, grp.status AS status_processamento, m.jobs AS quantidade,
       contacts AS total_contatos, mean_minutes AS tempo_medio_minutos,
       m.jobs - (SELECT count(*) FROM gold_enriquecimentos g
                 WHERE g.id_workspace = m.grp.workspace AND g.status_processamento IS NOT DISTINCT FROM m.grp.status)
           AS quantidade_change
FROM measures m
