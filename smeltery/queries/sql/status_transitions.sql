WITH
-- include: usable_deliveries
versions AS (SELECT * FROM arrivals WHERE status_processamento IS NOT NULL),
-- include: spells
SELECT status_processamento AS from_status, next_status AS to_status, count(*) AS transitions,
       count(DISTINCT id_enriquecimento) AS jobs,
       round((100000 * transitions // sum(transitions) OVER (PARTITION BY from_status))::BIGINT * 0.001, 2)
           ::DECIMAL(5, 2) AS percentual,
       round((sum(epoch_us(valid_to) - epoch_us(valid_from)) // (60000 * transitions))::BIGINT * 0.001, 2)
           ::DECIMAL(14, 2) AS mean_stay_minutes
FROM spells
WHERE valid_to IS NOT NULL
GROUP BY from_status, to_status
