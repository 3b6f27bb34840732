WITH
-- include: usable_deliveries
states AS (
    SELECT *
    FROM (SELECT DISTINCT cycle_at::DATE AS as_of_day FROM arrivals) JOIN arrivals ON cycle_at::DATE <= as_of_day
    QUALIFY seq = max(seq) OVER (PARTITION BY as_of_day, id_enriquecimento)
)
SELECT as_of_day, status_processamento, count(*) AS jobs, coalesce(sum(total_contatos), 0)::BIGINT AS total_contatos
FROM states
GROUP BY ALL
