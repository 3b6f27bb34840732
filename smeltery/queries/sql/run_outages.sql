WITH
runs AS (
    SELECT status, time_bucket(INTERVAL 5 MINUTE, timestamp_inicio) AS slot
    FROM workflow_logs
    WHERE workflow_name = 'ORQUESTRADOR_5MIN' AND timestamp_inicio IS NOT NULL
),
gaps AS (
    SELECT slot + INTERVAL 5 MINUTE AS outage_start, lead(slot) OVER (ORDER BY slot) AS outage_end
    FROM (SELECT DISTINCT slot FROM runs WHERE status = 'SUCESSO')
)
SELECT *, date_diff('minute', outage_start, outage_end) // 5 AS missed_slots,
       (SELECT count(*) FROM runs WHERE slot >= outage_start AND slot < outage_end) AS attempts
FROM gaps
WHERE outage_start < outage_end
