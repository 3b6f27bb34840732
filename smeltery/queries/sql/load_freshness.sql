WITH
lags AS (
    SELECT dw_updated_at::DATE AS load_day,
           (epoch_us(dw_updated_at) - epoch_us(b.data_atualizacao)) * 0.000001 AS load_lag,
           (epoch_us(data_atualizacao_dw) - epoch_us(dw_updated_at)) * 0.000001 AS promotion_lag
    FROM bronze_enriquecimentos b LEFT JOIN gold_enriquecimentos g
      ON g.id_enriquecimento = b.id_enriquecimento AND data_atualizacao_dw >= dw_updated_at
)
SELECT load_day, count(*) AS jobs, count(*) FILTER (load_lag > 300) AS loaded_late,
       max(load_lag)::DECIMAL(20, 6) AS max_load_lag, count(*) - count(promotion_lag) AS waiting,
       count(*) FILTER (promotion_lag > 300) AS promoted_late,
       list(promotion_lag ORDER BY promotion_lag NULLS LAST)[(95 * count(promotion_lag) + 99) // 100]::DECIMAL(20, 6)
           AS p95_promotion_lag
FROM lags
GROUP BY load_day
