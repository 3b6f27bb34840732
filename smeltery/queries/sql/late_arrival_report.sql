WITH
-- include: usable_deliveries
compared AS (
    SELECT *, (epoch_us(cycle_at) - epoch_us(data_atualizacao)) * 0.000001 AS delay,
           max(data_atualizacao) OVER (
               PARTITION BY id_enriquecimento ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS newest
    FROM arrivals
)
SELECT cycle_at::DATE AS cycle_day,
       CASE WHEN data_atualizacao IS NULL THEN 'untimed' WHEN newest IS NULL THEN 'first'
            WHEN data_atualizacao > newest THEN 'newer' WHEN data_atualizacao < newest THEN 'stale'
            ELSE 'same_time' END AS arrival_kind,
       count(*) AS arrivals, count(DISTINCT id_enriquecimento) AS jobs,
       count(*) FILTER (delay > 3600) AS over_one_hour, max(delay)::DECIMAL(20, 6) AS max_delay_seconds
FROM compared
GROUP BY ALL
