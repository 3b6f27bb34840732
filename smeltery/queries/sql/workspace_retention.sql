WITH
activity AS (
    SELECT id_workspace, date_trunc('week', data_criacao)::DATE AS monday,
           min(monday) OVER (PARTITION BY id_workspace) AS cohort_week
    FROM gold_enriquecimentos
    WHERE data_criacao IS NOT NULL
),
cohorts AS (SELECT cohort_week, count(DISTINCT id_workspace) AS cohort_size FROM activity GROUP BY cohort_week)
SELECT cohort_week, ((monday - cohort_week) // 7)::INTEGER AS weeks_since,
       count(DISTINCT id_workspace) AS active_workspaces, cohort_size,
       round((100000 * active_workspaces // cohort_size) * 0.001, 2)::DECIMAL(5, 2) AS retention_pct
FROM activity JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, weeks_since, cohort_size
