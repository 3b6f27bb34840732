WITH
-- include: gold_after_deliveries
states AS (
    SELECT id_enriquecimento, data_criacao, true AS is_before FROM gold_enriquecimentos
    UNION ALL
    SELECT id_enriquecimento, data_criacao, false FROM gold
)
SELECT data_criacao::DATE AS created_day,
       count(*) FILTER (is_before) AS rows_before, count(*) FILTER (NOT is_before) AS rows_after,
       bool_or(id_enriquecimento IN (SELECT id_enriquecimento FROM changes)) AS rewritten
FROM states
GROUP BY created_day
