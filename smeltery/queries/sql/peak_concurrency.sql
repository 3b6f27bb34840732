WITH
events AS (
    SELECT id_workspace, unnest([data_criacao, data_atualizacao]) AS instant, unnest([1, -1]) AS step
    FROM gold_enriquecimentos
    WHERE data_criacao < data_atualizacao
),
levels AS (
    SELECT *, sum(step) OVER timeline AS running, epoch_us(lead(instant) OVER timeline) - epoch_us(instant) AS micros
    FROM events
    WINDOW timeline AS (PARTITION BY id_workspace ORDER BY instant)
)
SELECT id_workspace, count(*) // 2 AS jobs, max(running)::BIGINT AS peak_jobs,
       first(instant ORDER BY running DESC, instant) AS peak_at,
       ((sum(micros) FILTER (running > 0))::BIGINT * 0.000001)::DECIMAL(20, 6) AS busy_seconds
FROM levels
GROUP BY id_workspace
