WITH
versioned AS (
    SELECT *, (id_workspace, nome_workspace, total_contatos, tipo_contato, status_processamento,
               data_criacao, data_atualizacao) AS version
    FROM feed_records
    WHERE id_enriquecimento IS NOT NULL
),
marked AS (
    SELECT *, count(DISTINCT version) OVER (PARTITION BY id_enriquecimento, data_atualizacao) > 1 AS conflicts
    FROM versioned
)
SELECT id_enriquecimento, count(*) AS row_count, count(DISTINCT arrival_id) AS arrivals,
       count(DISTINCT version) AS versions,
       count(DISTINCT data_atualizacao) FILTER (conflicts) AS conflicting_times
FROM marked
GROUP BY id_enriquecimento
HAVING count(*) > 1
