-- From gold. ranking: every workspace and name with its measures and rank.
grouped AS (SELECT *, {id: id_workspace, name: nome_workspace} AS grp FROM gold),
-- include: measures
ranking AS (
    SELECT grp.id AS id_workspace, grp.name AS nome_workspace, jobs AS quantidade_jobs,
           contacts AS total_contatos, success_rate AS taxa_sucesso, mean_minutes AS tempo_medio_minutos,
           row_number() OVER (ORDER BY contacts DESC NULLS LAST, jobs DESC, grp.id, grp.name NULLS LAST) AS rank_no
    FROM measures
),
