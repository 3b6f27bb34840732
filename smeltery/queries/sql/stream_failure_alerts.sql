WITH
outcomes AS (
    SELECT DISTINCT id_enriquecimento, status_processamento, data_atualizacao
    FROM feed_records
    WHERE id_enriquecimento IS NOT NULL AND data_atualizacao IS NOT NULL
      AND status_processamento IN ('COMPLETED', 'FAILED', 'CANCELED')
),
windowed AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, data_atualizacao) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM outcomes
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end,
       count(*) AS finished, count(*) FILTER (status_processamento = 'FAILED') AS failed,
       round((100000 * failed // finished) * 0.001, 2)::DECIMAL(5, 2) AS failure_pct,
       finished >= 10 AND 2 * failed >= finished AS alert
FROM windowed
GROUP BY window_start
