WITH
-- include: peer_durations
SELECT tipo_contato, categoria_tamanho_job, n AS jobs, durations[(50 * n + 99) // 100] AS p50,
       durations[(90 * n + 99) // 100] AS p90, durations[(99 * n + 99) // 100] AS p99, durations[n] AS max_minutes
FROM peers
