WITH
-- include: usable_deliveries
starts AS (
    SELECT id_enriquecimento, min(data_atualizacao) AS started_at, started_at + INTERVAL 6 HOUR AS deadline
    FROM arrivals
    WHERE status_processamento = 'PROCESSING'
    GROUP BY id_enriquecimento
),
progress AS (
    SELECT *, (SELECT min(data_atualizacao) FROM arrivals a
               WHERE a.id_enriquecimento = s.id_enriquecimento AND data_atualizacao >= started_at
                 AND status_processamento IN ('COMPLETED', 'FAILED', 'CANCELED')) AS finished_at
    FROM starts s
)
SELECT * FROM progress
WHERE deadline < (SELECT max(cycle_at) FROM feed_records) AND coalesce(finished_at > deadline, true)
