WITH
-- include: derived_bronze
statuses AS (
    SELECT status_processamento, true AS in_gold FROM gold_enriquecimentos
    UNION ALL
    SELECT status_processamento, false FROM derived
)
SELECT status_processamento, count(*) FILTER (in_gold) AS gold_jobs, count(*) - gold_jobs AS bronze_jobs,
       bronze_jobs - gold_jobs AS difference,
       round((100000 * nullif(gold_jobs, 0) // (SELECT count(*) FROM gold_enriquecimentos)) * 0.001, 2)
           ::DECIMAL(5, 2) AS percentual
FROM statuses
GROUP BY status_processamento
