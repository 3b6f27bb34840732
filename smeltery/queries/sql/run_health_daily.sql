WITH
runs AS (
    SELECT *, EXISTS (
        SELECT 1 FROM workflow_logs e
        WHERE e.workflow_name = r.workflow_name AND r.timestamp_inicio < e.timestamp_fim
          AND (e.timestamp_inicio < r.timestamp_inicio OR (e.timestamp_inicio = r.timestamp_inicio AND e.id < r.id))
    ) AS held_up
    FROM workflow_logs r
)
SELECT workflow_name, timestamp_inicio::DATE AS run_day, count(*) AS runs,
       count(*) FILTER (status = 'SUCESSO') AS succeeded, count(*) FILTER (status = 'ERRO') AS failed,
       count(*) - count(timestamp_fim) AS unfinished,
       count(*) FILTER (timestamp_fim > timestamp_inicio + INTERVAL 300 SECOND) AS overruns,
       count(*) FILTER (held_up) AS overlapping,
       coalesce(sum(quantidade_processada), 0)::BIGINT AS rows_processed,
       coalesce(sum(quantidade_erros), 0)::BIGINT AS row_errors
FROM runs
GROUP BY ALL
